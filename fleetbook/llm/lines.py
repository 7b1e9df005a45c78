"""Removal of lines that repeat an earlier one, exactly or but for one word.

In lines of few words, as in scripts without spaces, every character is taken
for a word, so that one character may differ.

Equal lines are found by their digest. Lines that differ by one replaced,
added or missing word share their first or their second half. So every line
has keys made of a half and its length, and where another line shares a key,
it emits the hash of each variant of the other half with one word deleted.
Lines that share a variant are compared, and the earliest stays.

Each variant is reduced to its earliest line before anything is joined: the
work grows with the text, not with the square of a group. Results between the
steps are written, so that the planner knows their sizes when it joins them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbook.session import fresh_folder, scratch_folder

# Lines under EDIT_WORDS are compared by characters, and those under EDIT_CHARS too only exactly.
EDIT_WORDS = 8
EDIT_CHARS = 20
_HASH_VALUES = 1 << 20


def _normal(line: Column) -> Column:
    """Lower case, with single spaces between the words."""
    odd = F.lit(False)
    for space in ("  ", "\t", "\r", "\f", "\v"):
        odd = odd | F.contains(line, F.lit(space))
    return F.trim(F.lower(F.when(odd, F.regexp_replace(line, r"[ \t\r\f\x0B]+", " ")).otherwise(line)))


def _n_words(line: Column) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _spaced(line: Column) -> Column:
    """The line with its characters as words if it has few words but many characters."""
    apart = F.trim(F.regexp_replace(F.replace(line, F.lit(" "), F.lit("\t")), "(?s)(.)", "$1 "))
    return F.when((_n_words(line) < EDIT_WORDS) & (F.length(line) >= EDIT_CHARS), apart).otherwise(line)


def _first(line: Column, n: Column) -> Column:
    """The first ``n`` words, or the last if ``n`` is negative."""
    return F.call_function("substring_index", line, F.lit(" "), n)


def _without(line: Column, n: Column, i: Column) -> Column:
    """The line of ``n`` words without its i-th, counted from 1."""
    return F.trim(F.concat(_first(line, i - 1), F.lit(" "), _first(line, i - n)))


def _half_keys(line: Column, n: Column) -> Column:
    """Hashes of the halves that a line shares with those within one word of it.

    The first two are shared with lines of equal length, and are the last two
    of lines with one word more.
    """
    return F.array(*[F.xxhash64(F.lit(sign), size, _first(line, F.floor(size / 2).cast("int") * sign))
                     for size in (n, n - 1) for sign in (1, -1)])


def _variants(texts: DataFrame) -> DataFrame:
    """(first, id, at, role, variant) of the lines in ``texts`` (id, first, line, roles).

    Role ``same`` has the ``at``-th word deleted and meets lines of equal
    length; ``long`` has it deleted too, and meets the line that is one word
    shorter, which is there whole in role ``short``.
    """
    line, n, role = F.col("line"), F.col("n"), F.col("role")
    longer = role >= 2
    half = F.floor((n - F.when(longer, 1).otherwise(0)) / 2).cast("int")
    front = role % 2 == 0  # the first half is shared
    halves = (texts.withColumn("n", _n_words(line)).withColumn("role", F.explode("roles"))
              .select("id", "first", role, half.alias("half"), (n - half).alias("m"),
                      _first(line, F.when(front, half - n).otherwise(n - half)).alias("rest"),
                      F.element_at(_half_keys(line, n), role + 1).alias("key")))
    rest, m, key = F.col("rest"), F.col("m"), F.col("key")
    # Place 0 stands for the whole line; only lines in their own length have it.
    places = F.explode(F.sequence(F.when(longer, 1).otherwise(0), m))
    i = F.col("i")
    left = F.when(i == 0, rest).otherwise(_without(rest, m, i))
    return halves.withColumn("i", places).select(
        "first", "id", F.when(front, i + F.col("half")).otherwise(i).alias("at"),
        F.when(longer, "long").when(i == 0, "short").otherwise("same").alias("role"),
        F.xxhash64(key, F.when(longer, 0).otherwise(i), left).alias("variant"))


def _lines(texts: DataFrame) -> DataFrame:
    """(key, _row, at, line, n, id) of the lines in ``texts`` (key, _row, text) that are not empty."""
    normal = F.transform(F.split("text", "\n"), _normal)
    return (texts.select("key", "_row", F.posexplode(normal).alias("at", "line"))
            .where("line != ''").withColumn("id", F.unhex(F.md5("line")))
            .withColumn("line", _spaced(F.col("line"))).withColumn("n", _n_words(F.col("line"))))


def _may_match(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """All rows whose ``column`` is in the only column of ``wanted``, and few others.

    Compares hash values of which there are a fixed number whatever the corpus,
    so that most rows are left out before any shuffle.
    """
    value = lambda c: F.pmod(F.xxhash64(c), F.lit(_HASH_VALUES)).cast("int")
    values = wanted.select(value(wanted.columns[0]).alias("_value")).distinct()
    return rows.join(F.broadcast(values), value(column) == F.col("_value"), "left_semi")


def _near_lines(docs: DataFrame, places: DataFrame, folder: str) -> DataFrame:
    """``id`` of every distinct line that is within one word of an earlier one.

    ``docs`` has (key, _row, text) and ``places`` (id, place, keys) of all lines.
    Intermediate tables go to ``folder``.
    """
    spark = docs.sparkSession

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    keys = places.where("keys IS NOT NULL").select("id", "place", F.posexplode("keys").alias("role", "key"))
    number, own = F.xxhash64("id"), F.col("role") < 2
    shared = written(
        keys.groupBy("key").agg(F.min(F.when(own, number)).alias("a"), F.max(F.when(own, number)).alias("b"),
                                F.max(~own).alias("longer"))
        .where("a != b OR (a IS NOT NULL AND longer)").select("key"), "shared")
    wanted = written(_may_match(keys, "key", shared).join(shared, "key").groupBy("id").agg(
        F.min("place").alias("first"), F.collect_set("role").alias("roles")), "wanted")
    # Most lines share no half: read only the texts that have the first place of one that does.
    likely = _may_match(_lines(_may_match(docs, "_row", wanted.select("first._row"))), "id", wanted.select("id"))
    # The text of the wanted lines, once each.
    texts = written(likely.groupBy("id").agg(F.any_value("line").alias("line")).join(wanted, "id"), "texts")

    variants = written(_variants(texts), "variants")
    me = F.struct("first", "id", "at")
    groups = written(
        variants.groupBy("variant").agg(F.min(me).alias("earliest"), F.count(F.lit(1)).alias("members"),
                                        F.min(F.when(F.col("role") == "short", me)).alias("short"))
        .where("members > 1").drop("members"), "groups")
    # Lines that are longer than the line of their variant need not be near each other.
    other = F.when(F.col("role") == "long", F.col("short")).otherwise(F.col("earliest"))
    pairs = (variants.join(groups, "variant").withColumn("other", other)
             .where(F.struct("other.first", "other.id") < F.struct("first", "id"))
             .select("id", F.col("other.id").alias("other"), "role",
                     F.when(F.col("role") == "short", F.col("other.at")).otherwise(F.col("at")).alias("at")))
    # Compare the texts themselves, so that equal hashes alone decide nothing.
    a, b, at = F.col("a"), F.col("b"), F.col("at")
    shorter_a, shorter_b = _without(a, _n_words(a), at), _without(b, _n_words(b), at)
    same = (F.when(F.col("role") == "same", shorter_a == shorter_b)
            .when(F.col("role") == "long", shorter_a == b).otherwise(a == shorter_b))
    return (pairs.join(texts.select("id", F.col("line").alias("a")), "id")
            .join(texts.select(F.col("id").alias("other"), F.col("line").alias("b")), "other")
            .where(same).select("id").distinct())


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove from every text the lines that repeat an earlier line of any text.

    The earliest occurrence, by ``key`` and then place in the text, stays.
    Lines are compared in lower case without extra white space; empty ones
    always stay. Where both have ``EDIT_WORDS`` words one word may differ, and
    in shorter lines of ``EDIT_CHARS`` characters one character. Adds ``n_lines`` and ``n_removed`` (int); input columns of
    these names are replaced and all others kept.

    NULL and empty texts stay as they are. Repeated rows with equal key and
    text are one document and keep the same lines. A NULL key comes first.
    """
    spark = docs.sparkSession
    result = fresh_folder(spark, "removed-lines")
    docs = docs.drop("n_lines", "n_removed").withColumn("_row", F.xxhash64(key, text))
    texts = docs.select(F.col(key).alias("key"), "_row", F.col(text).alias("text"))
    lines = _lines(texts)
    with scratch_folder(spark, "lines") as folder:
        (lines.select("id", F.struct("key", "_row", "at").alias("place"),
                      F.when(F.col("n") >= EDIT_WORDS, _half_keys(F.col("line"), F.col("n"))).alias("keys"))
         .write.parquet(f"{folder}/all"))
        places = spark.read.parquet(f"{folder}/all")
        near = _near_lines(texts, places, folder)
        # Where a repeated line stays: at its first place, or nowhere if it is near an earlier one.
        copies = (places.groupBy("id").agg(F.min("place").alias("stays"), F.count(F.lit(1)).alias("n"))
                  .where("n > 1").select("id", "stays"))
        near.withColumn("near", F.lit(True)).join(copies, "id", "full").select(
            "id", F.when(F.col("near").isNull(), F.col("stays")).alias("stays")).write.parquet(f"{folder}/repeated")
        repeated = spark.read.parquet(f"{folder}/repeated")
        (_may_match(places.select("id", "place"), "id", repeated.select("id")).join(repeated, "id")
         .where(~F.col("place").eqNullSafe(F.col("stays")))
         .groupBy(F.col("place._row").alias("_row")).agg(F.sort_array(F.collect_set("place.at")).alias("_gone"))
         .write.parquet(result))
    removed = spark.read.parquet(result)
    breaks = F.octet_length(text) - F.octet_length(F.replace(F.col(text), F.lit("\n"), F.lit("")))

    def kept(every: Column) -> Column:
        """The runs of lines between those that go."""
        runs = F.zip_with(F.concat(F.array(F.lit(-1)), "_gone"), F.concat("_gone", F.array(F.size(every))),
                          lambda a, b: F.slice(every, a + 2, b - a - 1))
        return F.array_join(F.flatten(runs), "\n")

    # The array around the lines makes them one value, split once for each text.
    left = F.element_at(F.transform(F.array(F.split(text, "\n")), kept), 1)
    return (docs.join(removed, "_row", "left")
            .withColumns({"n_lines": F.coalesce(breaks + 1, F.lit(0)), "n_removed": F.coalesce(F.size("_gone"), F.lit(0)),
                          text: F.when(F.col("_gone").isNull(), F.col(text)).otherwise(left)})
            .drop("_row", "_gone"))
