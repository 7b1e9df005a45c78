"""The nearest of many names for each of many texts, without comparing all pairs.

Texts within ``n`` edits of each other become equal when at most ``n``
characters are deleted from each. Every text is therefore listed under what is
left of it after up to ``n`` deletions, and only texts listed together are
compared. A long text has too many deletions, but it can be cut into ``n + 1``
parts of which one must appear unchanged, at most ``n`` places away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters from which on texts are found by their parts.
LONG = 40


def _deletions(text: Column, most: int) -> Column:
    """The hash of every text that up to ``most`` deletions of single characters leave."""
    found = last = F.array(text)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, lambda t: F.transform(
            F.sequence(F.lit(1), F.greatest(F.char_length(t), F.lit(1))),
            lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.char_length(t)))))))
        found = F.array_distinct(F.concat(found, last))
    return F.array_distinct(F.transform(found, lambda t: F.xxhash64(t)))


def _parts(length: Column, most: int) -> Column:
    """``(part, start, size)`` of the ``most + 1`` even parts of a name of ``length`` characters."""
    return F.transform(F.sequence(F.lit(0), F.lit(most)), lambda i: F.struct(
        i.alias("part"), (F.floor(length * i / (most + 1)) + 1).cast("int").alias("start"),
        (F.floor(length * (i + 1) / (most + 1)) - F.floor(length * i / (most + 1))).cast("int").alias("size")))


def nearest_names(texts: DataFrame, names: DataFrame, most: int = 2) -> DataFrame:
    """``(text, name, distance)``: for every text the nearest name at most ``most`` edits away, if there is one.

    ``texts`` has a column ``text``; ``names`` has ``name`` and the form ``key``
    that texts are compared with. An edit inserts, deletes or replaces one
    character (code point). Of equally near names the first in code point order
    is taken. Repeated texts and names count once; NULLs are left out.
    """
    texts = texts.select("text").where("text IS NOT NULL").distinct().withColumn("size", F.char_length("text"))
    names = names.select("name", "key").where("key IS NOT NULL").distinct().withColumn("length", F.char_length("key"))

    short = texts.where(F.col("size") <= LONG).select("text", F.explode(_deletions(F.col("text"), most)).alias("left"))
    pairs = short.join(names.where(F.col("length") <= LONG + most).select(
        "name", "key", F.explode(_deletions(F.col("key"), most)).alias("left")), "left")
    # A text may have lost or gained characters before the part, so it is tried at every place nearby.
    shifts = F.sequence(F.lit(-most), F.lit(most))
    tried = (texts.where(F.col("size") > LONG).withColumn("length", F.explode(F.transform(shifts, lambda d: F.col("size") + d)))
             .select("text", "length", F.inline(_parts(F.col("length"), most)))
             .withColumn("at", F.explode(F.transform(shifts, lambda d: F.col("start") + d))).where("at > 0")
             .select("text", "length", "part", F.xxhash64(F.substring("text", F.col("at"), F.col("size"))).alias("left")).distinct())
    listed = (names.where(F.col("length") > LONG - most).select("name", "key", "length", F.inline(_parts(F.col("length"), most)))
              .select("name", "key", "length", "part", F.xxhash64(F.substring("key", F.col("start"), F.col("size"))).alias("left")))
    pairs = pairs.select("text", "name", "key").unionByName(
        tried.join(listed, ["length", "part", "left"]).select("text", "name", "key")).distinct()
    near = pairs.withColumn("distance", F.levenshtein("text", "key", most)).where("distance >= 0")
    return near.groupBy("text").agg(F.min(F.struct("distance", "name")).alias("best")).select(
        "text", "best.name", "best.distance")
