"""Helpers for operators that run Python over whole texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Rows handed back to Spark at once; texts are worked on one by one.
_ROWS = 2000


def add_text_columns(docs: DataFrame, texts: Sequence[str], schema: str,
                     make: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """Add the columns of ``schema``, computed from the string columns ``texts``.

    ``make`` is called once per task and returns the function that turns the
    values of one row into its new columns. Input columns that have the name
    of a new one are replaced, the others pass through unchanged.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    new = StructType.fromDDL(schema)
    kept = [c for c in docs.columns if c.lower() not in {f.name.lower() for f in new}]
    # The texts travel as extra last columns, so that names never clash.
    sent = docs.select(*[F.col(f"`{c}`") for c in kept],
                       *[F.col(f"`{c}`").cast("string").alias(f"_text{i}") for i, c in enumerate(texts)])
    types = [f.type for f in to_arrow_schema(new)]
    names = [*kept, *new.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS):
                part = batch.slice(start, _ROWS)
                rows = [function(*(v.as_py() for v in row))
                        for row in zip(*part.columns[len(kept):])]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:len(kept)], *(pa.array(c, t) for c, t in zip(zip(*rows), types))],
                    names=names)

    return sent.mapInArrow(run, StructType([*docs.select(*[F.col(f"`{c}`") for c in kept]).schema, *new]))


_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
SLICE = 1 << 20
_BYTE_KEYS = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(int(_BASE), SLICE + 1)
_INVERSE = _powers(pow(int(_BASE), -1, 1 << 64), SLICE + 1)


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit numbers evenly (a bijection for each seed)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def run_hashes(b: np.ndarray, between: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes that are not ``between`` runs; ``b`` has at most ``SLICE`` bytes."""
    edge = np.ones(len(b) + 2, bool)
    edge[1:-1] = between
    edges = np.flatnonzero(edge[1:] != edge[:-1])
    begin, stop = edges[::2], edges[1::2]
    sums = np.zeros(len(b) + 1, np.uint64)
    np.cumsum(_BYTE_KEYS[b] * _POWERS[:len(b)], out=sums[1:])
    return mix((sums[stop] - sums[begin]) * _INVERSE[begin])


def word_hashes(text: str | None, marks: bool = False) -> np.ndarray:
    """A 64-bit hash of each word of a text.

    Words are divided by ASCII white space or, if ``marks``, by every ASCII
    character that is neither a letter nor a digit.
    Equal words have equal hashes on every machine. A running sum over the
    bytes gives all words of a slice at once.
    """
    raw = (text or "").encode("utf-8", "surrogatepass")
    found, at = [], 0
    while at < len(raw):
        end = min(len(raw), at + SLICE)
        if end < len(raw):  # end the slice at white space; a longer word is cut
            cut = max(raw.rfind(b" ", at, end), raw.rfind(b"\n", at, end))
            end = cut + 1 if cut > at else end
        b = np.frombuffer(raw, np.uint8, end - at, at)
        found.append(run_hashes(b, (_MARKS if marks else _SPACE)[b]))
        at = end
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the runs of ``size`` words; a shorter text is one shingle."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = out * _BASE + words[k:k + n]
    return mix(out, size)
