"""Cross-entropy difference: how much more a text resembles a target set than the corpus.

Two bigram models, one of the target documents and one of all documents,
share a vocabulary and differ only in their counts. A text's score is the mean
over its words of the background model's loss minus the target model's loss.

Words and pairs of words belong to the models from a fixed number of
occurrences on, so the models are tables that grow with the corpus. Every text
looks up its distinct words and pairs there by a join. The most frequent ones,
of which there is a bounded number at any size, are sent to all tasks instead,
which keeps them out of the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbook.llm.texts import word_hashes
from fleetbook.session import fresh_folder, scratch_folder, settings

# Rarer words are one unknown word, and rarer pairs are backed off to single words.
LEAST_COUNT = 5
DISCOUNT = 0.75
# Share of all words from which a word or a pair is sent to all tasks.
_SENT = 2.0 ** -20
# Words that a task adds up before it hands them on, and rows handed on at once.
_HELD, _ROWS = 2_000_000, 50_000
_FILTER_BITS = 1 << 26
# Pairs are counted and looked up in so many turns, each with its share of them, as their shuffles take the most disk.
# A power of two.
_TURNS = 2
# Lets Spark drop texts that a join won't select before it shuffles them, at any size of the texts.
_JOIN_FILTER = {"spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
                "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g"}


def _words(text: str | None) -> np.ndarray:
    return word_hashes(text).view(np.int64)


def _words_and_ends(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word, and 1 for the last of the text, which has no word after it."""
    return words, (np.arange(len(words)) == len(words) - 1).astype(np.int64)


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of equal values begin, and how long they are."""
    first = np.flatnonzero(np.diff(ordered, prepend=~ordered[:1]))
    return first, np.diff(first, append=len(ordered))


def _known_neighbours(bits: np.ndarray, turn: int, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A turn's neighbours that may both be known; a pair occurs no more often than its words."""
    likely = _likely(bits, words)
    both = likely[:-1] & likely[1:] & (words[1:] & _TURNS - 1 == turn)
    return words[:-1][both], words[1:][both]


def _shortened(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``common`` words as one small number and 0, which take half the space in a shuffle."""
    if not len(common):
        return a, b
    at = [np.minimum(np.searchsorted(common, x), len(common) - 1) for x in (a, b)]
    short = (common[at[0]] == a) & (common[at[1]] == b)
    return np.where(short, at[0] * len(common) + at[1], a), np.where(short, 0, b)


def _restored(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that ``_shortened`` was given."""
    short, a, b = b == 0, a.copy(), b.copy()
    a[short], b[short] = (common[x] for x in np.divmod(a[short], max(len(common), 1)))
    return a, b


def _count(docs: DataFrame, target: DataFrame, parts: Callable[[np.ndarray], tuple],
           shorten: Callable[[np.ndarray, np.ndarray], tuple] = lambda a, b: (a, b)) -> DataFrame:
    """(a, b, n, m): how often ``parts`` occur in the only column of ``docs`` and of ``target``, ``shorten``ed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def rows():
            a, b = (np.concatenate([np.zeros(0, np.int64), *(h[k] for h in held)]) for k in (0, 1))
            keys = a << 1 ^ b
            order = np.argsort(keys)
            first, n = _runs(keys[order])
            first = order[first]
            order = np.argsort(a[first])  # rows compress better beside their like
            first, n = first[order], n[order]
            for start in range(0, len(first), _ROWS):
                at = first[start:start + _ROWS]
                yield pa.RecordBatch.from_arrays(
                    [*map(pa.array, shorten(a[at], b[at])), pa.array(n[start:start + _ROWS])], names=["a", "b", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.append(parts(_words(text.as_py())))
                size += len(held[-1][0])
                if size >= _HELD:
                    yield from rows()
                    held, size = [], 0
        yield from rows()

    all_, wanted = (d.mapInArrow(run, "a long, b long, n long") for d in (docs, target))
    none = F.lit(0).cast("long")
    return (all_.select("a", "b", "n", none.alias("m")).unionAll(wanted.select("a", "b", none, "n"))
            .groupBy("a", "b").agg(F.sum("n").alias("n"), F.sum("m").alias("m")))


def _bits(target: Column, background: Column) -> Column:
    return F.log2(target) - F.log2(background)


def _models(docs: DataFrame, target: DataFrame, folder: str) -> tuple[DataFrame, float, int]:
    """(key, value, n, pair) of all known words and pairs, the value of an unknown word, and the number of words.

    The values of a text's words, of its pairs and of its last word (whose key
    is inverted) add up to what its words differ from unknown ones.
    """
    spark = docs.sparkSession
    known = F.greatest("n", "m") >= LEAST_COUNT

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("append").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    words = written(_count(docs, target, _words_and_ends).groupBy(F.col("a").alias("word")).agg(
        F.sum("n").alias("n"), F.sum("m").alias("m"),
        F.sum(F.when(F.col("b") == 0, F.col("n")).otherwise(0)).alias("after_n"),
        F.sum(F.when(F.col("b") == 0, F.col("m")).otherwise(0)).alias("after_m")), "words")
    total = words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in (
        F.col("n"), F.col("m"), known.cast("long"), F.when(~known, F.col("n")), F.when(~known, F.col("m")))]).first()
    # One is added to the count of every known word and of the unknown one.
    all_n, all_m = total[0] + total[2] + 1, total[1] + total[2] + 1
    unknown = float(np.log2((total[4] + 1) / all_m) - np.log2((total[3] + 1) / all_n))
    common = words.where(F.col("n") >= total[0] * _SENT).select("word").orderBy("word").toArrow()["word"].to_numpy()
    words = words.where(known)
    shared = spark.sparkContext.broadcast((common, _filter(words.select(F.col("word").alias("key")))))

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pair = _restored(shared.value[0], *(c.to_numpy() for c in batch.columns[:2]))
            yield pa.RecordBatch.from_arrays([*map(pa.array, pair), *batch.columns[2:]], names=batch.schema.names)

    for turn in range(_TURNS):
        pairs = written(_count(docs, target, lambda words, turn=turn: _known_neighbours(shared.value[1], turn, words),
                               lambda a, b: _shortened(shared.value[0], a, b)).where(known)
                        .mapInArrow(restore, "a long, b long, n long, m long"), "pairs")
    shared.destroy()

    kept = {c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) for c in "nm"}
    stored = pairs.groupBy(F.col("a").alias("word")).agg(*[F.sum(kept[c]).alias(f"stored_{c}") for c in "nm"])
    # A word that never occurs in a set has no pairs there and only backs off.
    left = {c: F.when(F.col(f"after_{c}") > 0, 1 - F.coalesce(f"stored_{c}", F.lit(0.0)) / F.col(f"after_{c}"))
            .otherwise(1.0) for c in "nm"}
    words = written(words.join(stored, "word", "left").select(
        "word", "n", "after_n", "after_m", left["n"].alias("left_n"), left["m"].alias("left_m"),
        ((F.col("n") + 1) / all_n).alias("single_n"), ((F.col("m") + 1) / all_m).alias("single_m")), "known")
    left_bits, word_bits = _bits(F.col("left_m"), F.col("left_n")), _bits(F.col("single_m"), F.col("single_n"))
    both = {c: kept[c] / F.greatest(F.col(f"after_{c}"), F.lit(1)) + F.col(f"left_{c}") * F.col(f"single_{c}")
            for c in "nm"}
    of_pairs = (pairs.join(words.drop("n", "single_n", "single_m").withColumnRenamed("word", "a"), "a")
                .join(words.select(F.col("word").alias("b"), "single_n", "single_m"), "b")
                .select(F.shiftleft("a", 1).bitwiseXOR(F.col("b")).alias("key"),
                        (_bits(both["m"], both["n"]) - left_bits - word_bits).alias("value"), "n",
                        F.lit(True).alias("pair")))
    of_words = words.select("n", F.inline(F.array(
        F.struct(F.col("word").alias("key"), (word_bits + left_bits - unknown).alias("value")),
        F.struct(F.bitwise_not("word").alias("key"), (-left_bits).alias("value"))))).select(
            "key", "value", "n", F.lit(False).alias("pair"))
    return of_pairs.unionByName(of_words), unknown, total[0]


def _filter(keys: DataFrame) -> np.ndarray:
    """A bit for every hash value that a key has; there is a fixed number of values."""
    value = F.pmod("key", F.lit(_FILTER_BITS))
    found = keys.groupBy(F.shiftright(value, 6).alias("at")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), value.bitwiseAND(F.lit(63)).cast("int")))
        .alias("bits")).toArrow()
    out = np.zeros(_FILTER_BITS >> 6, np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out


def _likely(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those that ``_filter`` was given; true for all that are."""
    place = keys & (_FILTER_BITS - 1)
    return bits[place >> 6] >> (place & 63) & 1 == 1


def score_texts(docs: DataFrame, target: DataFrame, text: str = "text") -> DataFrame:
    """Add ``ce_difference`` (double, bits per word) to every row of ``docs``.

    Above 0 the text is more like ``target``, whose column ``text`` holds the
    wanted documents, than like ``docs``. Texts without a word, NULL included,
    have a NULL score and teach the models nothing. Repeated rows count as
    often as they occur. With an empty target all scores only reflect its even
    spread over the vocabulary. An input column of the new name is replaced.
    """
    spark = docs.sparkSession
    scores = fresh_folder(spark, "scores")
    with scratch_folder(spark, "language-models") as folder:
        with scratch_folder(spark, "language-model-counts") as counts:
            # The target is read often and may come from a join that moves whole texts, so it is written once.
            with settings(spark, _JOIN_FILTER):
                target.select(text).write.option("compression", "zstd").parquet(f"{counts}/target")
            model, unknown, total = _models(docs.select(text), spark.read.parquet(f"{counts}/target"), counts)
            model.write.parquet(f"{folder}/model")
        model = spark.read.parquet(f"{folder}/model")
        frequent = F.col("n") >= total * _SENT
        sent = model.where(frequent).select("key", "value").orderBy("key").toArrow()
        rest = model.where(~frequent).select("key", "value")
        shared = spark.sparkContext.broadcast((sent["key"].to_numpy(), sent["value"].to_numpy(), _filter(model)))

        def look_up(batches: Iterator[pa.RecordBatch], turn: int) -> Iterator[pa.RecordBatch]:
            """A row with what the frequent keys of a text add up to, and one for each other key."""
            known, values, bits = shared.value
            for batch in batches:
                for start in range(0, batch.num_rows, 1000):
                    rows = []
                    for number, value in zip(*(c[start:start + 1000] for c in batch.columns)):
                        words = _words(value.as_py())
                        if not len(words):
                            continue
                        keys = np.concatenate([words, ~words[-1:], words[:-1] << 1 ^ words[1:]])
                        keys = np.sort(keys[keys & _TURNS - 1 == turn])
                        first, n = _runs(keys)
                        keys, own = keys[first], 0.0
                        likely = _likely(bits, keys)
                        keys, n = keys[likely], n[likely]
                        if len(known):
                            at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                            here = known[at] == keys
                            own = float(n[here] @ values[at[here]])
                            keys, n = keys[~here], n[~here]
                        row, none = number.as_py(), np.zeros(len(keys), np.int64)
                        rows.append((np.full(len(none) + 1, row), np.append(keys, row), np.append(n, 0),
                                     np.append(none, own), np.append(none, 0 if turn else len(words))))
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*rows)],
                                                         names=["_text", "key", "n", "own", "words"])

        docs = docs.drop("ce_difference").withColumn("_text", F.xxhash64(text))
        for turn in range(_TURNS):
            (docs.select("_text", F.col(text).cast("string")).mapInArrow(
                lambda batches, turn=turn: look_up(batches, turn),
                "_text long, key long, n long, own double, words long")
             .join(rest.where(F.pmod("key", F.lit(_TURNS)) == turn), "key", "left").groupBy("_text")
             .agg(F.sum(F.col("own") + F.col("n") * F.coalesce("value", F.lit(0.0))).alias("own"),
                  F.sum("words").alias("words")).write.mode("append").parquet(f"{folder}/sums"))
        shared.destroy()
        # Equal texts add up the same values, and as many words each.
        (spark.read.parquet(f"{folder}/sums").groupBy("_text")
         .agg((F.sum("own") / F.sum("words") + unknown).alias("ce_difference")).write.parquet(scores))
    return docs.join(spark.read.parquet(scores), "_text", "left").drop("_text")
