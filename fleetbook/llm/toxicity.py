"""Score texts for toxicity with a linear classifier of character n-grams.

Every n-gram is weighed by how much more often toxic texts hold it than others:
the naive Bayes log-count ratio. A logistic
regression over the n-grams so scaled then learns how far to trust each. An
n-gram whose ratio is small or may be chance has the ratio 0 and takes no part.

N-grams see text in lower case, with everything but letters and digits turned
into spaces, so that those with a space tell how words begin and end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbook.llm.texts import add_text_columns

SIZES = (3, 4, 5, 6)
# N-grams are told apart by this many bits of their hash.
BITS = 20
# The classifier is fitted on a sample: the ratios count the texts of this many labels at most, so that
# labels can be sent to the texts, and the regression sees this many of these texts. Both are chosen by hash.
FIT_LABELS, FIT_TEXTS = 100_000, 10_000
# How much a ratio must differ from 0 to take part, and how many of its standard errors.
LEAST_RATIO, LEAST_SIGNIFICANCE = 1.0, 4.0
_PENALTY = 1e-3
_SLICE = 1 << 20
_PLAIN = np.array([ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(128)], np.uint32)
_MULTIPLIER = np.uint32(0x9E3779B1)


def _ngrams(text: str | None) -> Iterator[np.ndarray]:
    """The hashes of all n-grams of a text, repeated ones too, in parts of bounded size."""
    text = f" {(text or '').lower()} "
    for start in range(0, len(text), _SLICE):
        # Slices overlap, so that no n-gram is lost between them.
        part = text[start:start + _SLICE + SIZES[-1] - 1].encode("utf-32-le", "surrogatepass")
        c = np.frombuffer(part, np.uint32)
        c = np.where(c < 128, _PLAIN[np.minimum(c, 127)], c)
        h = c
        for size in range(2, SIZES[-1] + 1):
            if len(c) < size:
                break
            h = h[:-1] * _MULTIPLIER + c[size - 1:]
            if size in SIZES:
                mixed = (h ^ h >> np.uint32(15)) * np.uint32(0x85EBCA6B + 2 * size)
                yield mixed >> np.uint32(32 - BITS)


def _different(text: str | None, wanted: np.ndarray | None = None) -> np.ndarray:
    """The hashes that a text has, each once; if ``wanted`` is given, only those that it marks."""
    parts = [h if wanted is None else h[wanted[h]] for h in _ngrams(text)]
    return np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint32)


def _ratios(labelled: DataFrame) -> np.ndarray:
    """The log-count ratio of every hash, 0 where it tells little."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What the texts of a task add up to, by class; hash -1 counts the texts."""
        counts = np.zeros((2, (1 << BITS) + 1), np.int64)
        for batch in batches:
            for text, toxic in zip(*batch.columns):
                held = counts[toxic.as_py()]
                held[_different(text.as_py())] += 1
                held[-1] += 1
        found = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.where(found == 1 << BITS, -1, found)), pa.array(counts[0, found]), pa.array(counts[1, found])],
            names=["hash", "clean", "toxic"])

    found = labelled.mapInArrow(count, "hash long, clean long, toxic long").groupBy("hash").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow()
    counts = np.zeros((2, (1 << BITS) + 1))
    for row, name in enumerate(("clean", "toxic")):
        counts[row, found["hash"].to_numpy()] = found[name].to_numpy()
    clean, toxic = counts[:, :-1] + 1
    ratio = np.log(toxic / (counts[1, -1] + 2)) - np.log(clean / (counts[0, -1] + 2))
    ratio[np.abs(ratio) < np.maximum(LEAST_RATIO, LEAST_SIGNIFICANCE * np.sqrt(1 / toxic + 1 / clean))] = 0
    return ratio


def _fit(held: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of all hashes and the bias of a logistic regression on the hashes ``held`` by each text."""
    columns, at = np.unique(np.concatenate([np.zeros(0, np.int64), *held]), return_inverse=True)
    row = np.repeat(np.arange(len(held)), [len(h) for h in held])
    scale = ratio[columns]
    weight, bias = np.zeros(len(columns)), float(np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)))
    # Adam: steps of even length, whatever the number of texts that hold an n-gram.
    state = np.zeros((2, len(columns) + 1))
    for step in range(1, 301):
        z = bias + np.bincount(row, (weight * scale)[at], len(held))
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic) / max(len(toxic), 1)
        slope = np.append(np.bincount(at, error[row], len(columns)) * scale + _PENALTY * weight, error.sum())
        state[0] += 0.1 * (slope - state[0])
        state[1] += 0.001 * (slope ** 2 - state[1])
        move = 0.05 * (state[0] / (1 - 0.9 ** step)) / (np.sqrt(state[1] / (1 - 0.999 ** step)) + 1e-10)
        weight, bias = weight - move[:-1], bias - float(move[-1])
    weights = np.zeros(1 << BITS, np.float32)
    weights[columns] = weight * scale
    return weights, bias


def _chosen(key: Column, number: int, most: int) -> Column:
    """Whether a row belongs to about ``most`` of ``number`` rows, by the hash of ``key``."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 20)) < int(min(1.0, most / max(number, 1)) * (1 << 20))


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> DataFrame:
    """Add ``score`` (0 to 1, higher for texts more likely toxic) to every row of ``docs``.

    The classifier learns from the documents whose ``key`` ``labels`` names,
    with ``label`` 1 for toxic ones and 0 for others; other labels and those of
    no document are left out. Only the text decides a score, so equal texts
    have equal ones. NULL texts count as empty, and empty ones have the share of
    toxic texts that the classifier expects where nothing speaks for either
    class. Without labelled texts every score is 0.5. An input column named
    ``score`` is replaced.
    """
    labels = labels.where(F.col(f"`{label}`").isin(0, 1)).select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{label}`").cast("int").alias("toxic"))
    number = labels.count()
    labelled = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").cast("string").alias("text")).join(
        F.broadcast(labels.where(_chosen(F.col("key"), number, FIT_LABELS)).limit(FIT_LABELS)), "key").select(
            "text", "toxic", "key")
    ratio = _ratios(labelled.drop("key"))
    wanted = docs.sparkSession.sparkContext.broadcast(ratio != 0)

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [_different(t.as_py(), wanted.value).astype(np.int32) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(held, pa.list_(pa.int32())), batch.column(1)],
                                             names=["held", "toxic"])

    sample = labelled.where(_chosen(F.hash("key"), min(number, FIT_LABELS), FIT_TEXTS)).drop("key").mapInArrow(
        hold, "held array<int>, toxic int").limit(FIT_TEXTS).toArrow()
    weights, bias = _fit([h.values.to_numpy() if len(h) else np.zeros(0, np.int32) for h in sample["held"]],
                         sample["toxic"].to_numpy(), ratio)
    shared = docs.sparkSession.sparkContext.broadcast((weights, weights != 0, bias))

    def scorer():
        weights, known, bias = shared.value
        return lambda value: (float(1 / (1 + np.exp(-np.clip(bias + weights[_different(value, known)].sum(), -30, 30)))),)

    return add_text_columns(docs, [text], "score double", scorer)
