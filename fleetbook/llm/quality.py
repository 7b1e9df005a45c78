"""Document quality rules with a perplexity model of the corpus itself.

Simple counts reject very short and very repetitive texts. The others are
judged by a 4-gram model with modified Kneser-Ney smoothing, one per
language, counted by Spark over all documents. A text whose perplexity lies
far outside its language's usual range, above or below, is rejected.

A text is read as its UTF-8 bytes. ASCII characters count by kind, letters a-z
each for itself; every other character is spelled out, so that no two of them
look alike. A model is kept as sorted arrays of n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbook.llm.texts import add_text_columns
from fleetbook.session import fresh_folder, scratch_folder

ORDER = 4
CLASSES = 160
_SLICE = 1 << 20
# N-grams that a task holds before it adds them up and hands them on.
_HELD = 8_000_000
# Languages with a smaller share of all characters use one common model.
MIN_SHARE = 0.01
# How many interquartile ranges beyond the quartiles a perplexity may lie.
BAND = 3.5

FEATURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "log_perplexity double")


def _class_of(byte: int) -> int:
    """White space 0, letters a-z 1-26, capitals 27, digits 28, full stops and
    commas 29, other ASCII marks 30 and 31, and each byte of other characters
    a class of its own."""
    char = chr(byte)
    if byte >= 128:
        return byte - 96
    if char.isspace() or not char.isprintable():
        return 0
    if "a" <= char <= "z":
        return byte - 96
    if char.isupper():
        return 27
    if char.isdigit():
        return 28
    if char in ".,":
        return 29
    return 31 if char in "#*$%&|<>=+~^@\\/_{}[]`" else 30


_CLASS = np.array([_class_of(b) for b in range(256)], np.int32)


def _ngrams(text: str) -> Iterator[np.ndarray]:
    """A text's 4-grams as numbers, slice by slice; white space stands before it."""
    raw = b" " * (ORDER - 1) + text.encode("utf-8", "surrogatepass")
    for at in range(0, len(raw) - ORDER + 1, _SLICE):
        c = _CLASS[np.frombuffer(raw, np.uint8, min(_SLICE + ORDER - 1, len(raw) - at), at)]
        code = c[:len(c) - ORDER + 1]
        for k in range(1, ORDER):
            code = code * CLASSES + c[k:len(c) - ORDER + 1 + k]
        yield code


def count_ngrams(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """(lang, gram, n): in how many texts of all rows each n-gram occurs.

    Counting texts keeps the marks that a junk text repeats thousands of times
    from looking like ordinary language. Every task adds up its own texts
    first. A text of over a million bytes counts once per million.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[np.ndarray]] = {}
        size = 0

        def flush():
            for name, found in held.items():
                grams, n = np.unique(np.concatenate(found), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(n)],
                    names=["lang", "gram", "n"])
            held.clear()

        for batch in batches:
            for value, name in zip(batch.column(0), batch.column(1)):
                for code in _ngrams(value.as_py()):
                    once = np.unique(code)
                    held.setdefault(name.as_py(), []).append(once)
                    size += len(once)
                if size >= _HELD:
                    yield from flush()
                    size = 0
        yield from flush()

    rows = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.col(lang).cast("string"), F.lit("")).alias("lang"))
    return rows.mapInArrow(run, "lang string, gram int, n long").groupBy("lang", "gram").agg(
        F.sum("n").alias("n"))


class KneserNey:
    """Modified Kneser-Ney probabilities of n-grams in sorted arrays."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray):
        order = np.argsort(grams)
        levels = [(grams[order].astype(np.int64), counts[order])]
        for k in range(ORDER - 1, 0, -1):  # lower orders count different left neighbours
            levels.append(np.unique(levels[-1][0] % CLASSES ** k, return_counts=True))
        self.grams, self.logs, self.contexts, self.backoff = [], [], [], []
        lower = None
        for grams, counts in reversed(levels):
            discount = self._discounts(counts)[np.minimum(counts, 3)]
            contexts, where = np.unique(grams // CLASSES, return_inverse=True)
            total = np.bincount(where, counts)
            backoff = np.bincount(where, discount) / total
            below = 1 / CLASSES if lower is None else np.exp2(
                self._stored(len(self.grams) - 1, grams % CLASSES ** len(self.grams)))
            lower = (counts - discount) / total[where] + backoff[where] * below
            self.grams.append(grams)
            self.logs.append(np.log2(lower))
            self.contexts.append(contexts)
            self.backoff.append(np.log2(backoff))

    @staticmethod
    def _discounts(counts: np.ndarray) -> np.ndarray:
        """What is taken from counts of 1, 2 and at least 3."""
        n = [int((counts == k).sum()) for k in range(5)]
        if not all(n[1:]):
            return np.array([0, 0.5, 0.75, 0.9])  # too few kinds of counts to estimate from
        y = n[1] / (n[1] + 2 * n[2])
        found = [0.0] + [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
        return np.clip(found, [0, 0.05, 0.05, 0.05], [0, 0.95, 1.9, 2.9])

    def _stored(self, level: int, grams: np.ndarray) -> np.ndarray:
        return self.logs[level][np.searchsorted(self.grams[level], grams)]

    def log2(self, grams: np.ndarray, level: int = ORDER - 1) -> np.ndarray:
        """Log2 probability of each n-gram's last class after the others."""
        if level < 0:
            return np.full(len(grams), -np.log2(CLASSES))
        at = np.minimum(np.searchsorted(self.grams[level], grams), len(self.grams[level]) - 1)
        out = self.logs[level][at]
        new = np.flatnonzero(self.grams[level][at] != grams)
        if len(new):
            context = grams[new] // CLASSES
            at = np.minimum(np.searchsorted(self.contexts[level], context), len(self.contexts[level]) - 1)
            weight = np.where(self.contexts[level][at] == context, self.backoff[level][at], 0)
            out[new] = weight + self.log2(grams[new] % CLASSES ** level, level - 1)
        return out

    def log_perplexity(self, text: str) -> float | None:
        """Mean bits per character; None for an empty text."""
        bits = 0.0
        for code in _ngrams(text):
            grams, n = np.unique(code, return_counts=True)
            bits -= float(self.log2(grams) @ n)
        return bits / len(text) if text else None


def train_models(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, KneserNey]:
    """One model per language with at least ``MIN_SHARE`` of the text, and under ``""`` one for the rest.

    At most ``1 / MIN_SHARE + 1`` models reach the driver. The bytes of a
    character restrict each other, so a model has some entries for each
    different character and few more, however long the corpus is.
    """
    spark = docs.sparkSession
    with scratch_folder(spark, "ngrams") as folder:
        count_ngrams(docs, text, lang).write.parquet(folder)
        counts = spark.read.parquet(folder)
        total = counts.agg(F.sum("n")).first()[0] or 0
        large = [r[0] for r in counts.groupBy("lang").agg(F.sum("n").alias("n"))
                 .where(F.col("n") >= max(1, MIN_SHARE * total)).select("lang").collect()]
        named = F.when(F.col("lang").isin(large), F.col("lang")).otherwise("")
        table = (counts.groupBy(named.alias("lang"), "gram").agg(F.sum("n").alias("n"))).toArrow()
    parts = {name: table.filter(pc.equal(table["lang"], name)) for name in table["lang"].unique().to_pylist()}
    return {name: KneserNey(part["gram"].to_numpy(), part["n"].to_numpy()) for name, part in parts.items()}


def _repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three that the text has at least twice."""
    n = len(words)
    if n < 4:
        return 0
    index = dict(zip(words, range(n)))
    ids = np.fromiter(map(index.__getitem__, words), np.int64, n)
    pairs = ids[:-1] * n + ids[1:]
    if n >= 1 << 20:  # keep the triples within 63 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * n + ids[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    hit = np.isin(windows, twice)
    covered = np.zeros(n, bool)
    for k in range(3):
        covered[k:n - 2 + k] |= hit
    return int(covered.sum())


def _counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, characters in words, symbols, repeated lines and repeated words."""
    words = text.encode("utf-8", "surrogatepass").split()  # at ASCII white space
    seen, again = set(), 0
    for line in text.split("\n"):
        if line in seen:
            again += 1
        elif line.strip(" \t\n\v\f\r"):
            seen.add(line)
    return (len(words), len(text) - sum(map(text.count, " \t\n\v\f\r")),
            sum(map(text.count, "#*$%&|<>")), again, _repeated_words(words))


def judge(docs: DataFrame, text: str = "text", lang: str = "lang",
          keep_text: bool = True) -> DataFrame:
    """Add the quality features and the verdict to every row.

    New columns: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in windows of
    three that occur at least twice), ``log_perplexity`` (bits per character),
    ``base_failed`` (under 50 words, or over half of them repeated) and
    ``kept`` (neither that nor a perplexity outside the language's band).

    NULL text is empty and fails; a NULL language is the language ``""``.
    Repeated rows get equal verdicts. Input columns with the new names are
    replaced, all others are kept, but for the text if ``keep_text`` is false.
    The rows are written once to the checkpoint folder, since the bands need
    every perplexity first.
    """
    spark = docs.sparkSession
    trained = train_models(docs, text, lang)
    models = spark.sparkContext.broadcast(trained)

    def make():
        known = models.value

        def features(value: str | None, name: str | None) -> tuple:
            value = value or ""
            model = known.get(name or "") or known.get("")
            return (*_counts(value), model.log_perplexity(value) if model else None)

        return features

    folder = fresh_folder(spark, "quality")
    scored = add_text_columns(docs, [text, lang], FEATURES, make)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    language = F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(""))
    language = F.when(language.isin(list(trained)), language).otherwise("")
    scored = scored.drop("base_failed", "kept", *[text] * (not keep_text))
    (scored.withColumns({"base_failed": failed, "_lang": language})
     .write.parquet(folder))
    models.destroy()
    rows = spark.read.parquet(folder)
    quartiles = (rows.where(~F.col("base_failed")).groupBy("_lang")
                 .agg(F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000).alias("q")).collect())
    inside = F.lit(False)
    for r in quartiles:  # one per model
        low, high = r["q"]
        width = BAND * max(high - low, 0.02)
        inside = F.when(F.col("_lang") == r["_lang"],
                        F.col("log_perplexity").between(low - width, high + width)).otherwise(inside)
    return rows.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).drop("_lang")
