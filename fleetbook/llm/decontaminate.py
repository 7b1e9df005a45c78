"""Documents that repeat or paraphrase items of a benchmark.

Overlapping passages of every document and the benchmark's items are TF-IDF
vectors over the benchmark's words. A randomised singular value decomposition,
summed up by Spark over all passages of the corpus, gives a latent space in
which passages near an item are candidates. A candidate counts when it has most of
the item's words in the same order and, where words were changed, the item's
answer too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbook.llm.texts import mix, word_hashes
from fleetbook.session import fresh_folder, scratch_folder

# A passage is two steps long, so that an item of up to a step lies whole in one.
STEP = 48
RANK = 256
# Random sums of all passages, with signs, from which the latent space is worked out.
SUMS = 4 * RANK
CANDIDATE_COSINE = 0.35
# Weight of a word that every text and every item has; a rare word weighs about ten.
LEAST_WEIGHT = 0.1
# Share of an item's words that must follow in order: alone, and together with the answer.
COPIED, PARAPHRASED = 0.8, 0.6
# Benchmark text that is searched for at once, in bytes; more is searched in blocks.
BLOCK_BYTES = 8 << 20


class Items:
    """A block of benchmark items over their own vocabulary."""

    def __init__(self, rows: list[tuple[int, str, str]]):
        """``rows`` are (item_id, text, answer); those without a word are left out."""
        found = [(i, _words(text), _words(answer)) for i, text, answer in rows]
        found = [x for x in found if len(x[1])]
        self.vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *(w for x in found for w in x[1:])]))
        self.items = [(i, *(np.searchsorted(self.vocabulary, w) for w in both)) for i, *both in found]
        self.kind = np.min_scalar_type(len(self.vocabulary))
        self.idf = np.ones(len(self.vocabulary), np.float32)

    def read(self, text: str | None) -> tuple[bytes, bytes]:
        """A text as the vocabulary's words in order, and how many of them each step has."""
        words = _words(text)
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        places = np.flatnonzero(self.vocabulary[at] == words)
        return at[places].astype(self.kind).tobytes(), np.bincount(places // STEP).astype(np.uint8).tobytes()

    def weigh(self, frequency: np.ndarray, texts: int) -> None:
        """Set inverse document frequencies, over the texts or over the items, whichever is higher.

        An item that many texts hold makes its own words frequent in them, but not among the items.
        """
        own = np.bincount(np.concatenate([np.unique(words) for _, words, _ in self.items]),
                          minlength=len(self.vocabulary))
        self.idf = np.maximum.reduce([
            np.log((1 + texts) / (1 + frequency)), np.log((1 + len(self.items)) / (1 + own)),
            np.full(len(own), LEAST_WEIGHT)]).astype(np.float32)

    @staticmethod
    def steps(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The steps that have words of the vocabulary, and where each begins in the list of these words."""
        steps = np.flatnonzero(counts)
        return steps, (np.cumsum(counts, dtype=np.int64) - counts)[steps]

    def vectors(self) -> np.ndarray:
        """The items' own TF-IDF vectors, a row each."""
        out = np.zeros((len(self.items), len(self.vocabulary)), np.float32)
        for k, (_, words, _) in enumerate(self.items):
            np.add.at(out[k], words, 1)
        return _unit(out * self.idf)


def _arrays(row: tuple[pa.Scalar, pa.Scalar], items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Terms and counts as they were written."""
    return np.frombuffer(row[0].as_py(), items.kind), np.frombuffer(row[1].as_py(), np.uint8)


def _words(text: str | None) -> np.ndarray:
    return word_hashes((text or "").lower(), marks=True)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def _pairs_of_steps(steps: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Each step's values plus those of the step right behind it: a passage."""
    out = values.copy()
    adjacent = np.flatnonzero(steps[1:] == steps[:-1] + 1)
    out[adjacent] += values[adjacent + 1]
    return out


def common_in_order(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, with the rows of the table as bits."""
    where: dict[int, int] = {}
    for k, word in enumerate(a.tolist()):
        where[word] = where.get(word, 0) | 1 << k
    every = (1 << len(a)) - 1
    open_ = every
    for word in b.tolist():
        match = open_ & where.get(word, 0)
        open_ = ((open_ + match) | (open_ - match)) & every
    return len(a) - open_.bit_count()


def _read_texts(docs: DataFrame, key: str, text: str, items: Items, folder: str) -> DataFrame:
    """(key, terms, counts) of every text, written once; other words cannot match an item."""
    kind = docs.select(key).schema[0].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [items.read(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([r[k] for r in rows], pa.binary()) for k in (0, 1))],
                names=["key", "terms", "counts"])

    docs.select(key, F.col(text).cast("string")).mapInArrow(
        run, f"key {kind}, terms binary, counts binary").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _frequencies(texts: DataFrame, items: Items) -> tuple[np.ndarray, int]:
    """In how many distinct texts each vocabulary word occurs, and the number of these texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, texts = np.zeros(len(items.vocabulary), np.int64), 0
        for batch in batches:
            for terms in batch.column(0):
                once = np.zeros(len(seen), bool)
                once[np.frombuffer(terms.as_py(), items.kind)] = True
                seen += once
                texts += 1
        term = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *term], pa.int64()),
                                          pa.array([texts, *seen[term]], pa.int64())], names=["term", "n"])

    found = (texts.select("terms", "counts").distinct().mapInArrow(run, "term long, n long")
             .groupBy("term").agg(F.sum("n").alias("n"))).toArrow()
    counts = dict(zip(found["term"].to_pylist(), found["n"].to_pylist()))
    return np.array([counts.get(k, 0) for k in range(len(items.vocabulary))]), counts.get(-1, 0)


def _write_passages(texts: DataFrame, items: Items, folder: str) -> DataFrame:
    """(terms) of every distinct passage; those with the same words, in any order, are one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = []
                for value in zip(*batch.slice(start, 1000).columns):
                    terms, counts = _arrays(value, items)
                    found, first = items.steps(counts)
                    ends = np.append(first, len(terms))
                    last = np.arange(len(found)) + 1
                    last[:-1] += found[1:] == found[:-1] + 1
                    rows += [np.sort(terms[i:k]).tobytes() for i, k in zip(first.tolist(), ends[last].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["terms"])

    texts.select("terms", "counts").distinct().mapInArrow(run, "terms binary").distinct().write.parquet(folder)
    return texts.sparkSession.read.parquet(folder)


def _random_sums(passages: DataFrame, items: Items) -> tuple[np.ndarray, int]:
    """``SUMS`` rows that each add up a part of the passages' vectors with random signs, and the number of passages.

    Every passage is in one row. The rows span nearly the same leading directions as all passages do.
    """
    size = len(items.vocabulary)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(SUMS * size, np.float32), 0
        for batch in batches:
            for start in range(0, batch.num_rows, 5000):
                parts = batch.column(0)[start:start + 5000].to_pylist()
                term = np.frombuffer(b"".join(parts), items.kind).astype(np.int64)
                length = np.array([len(p) for p in parts]) // items.kind.itemsize
                first = np.cumsum(length) - length
                mark = mix(np.add.reduceat(mix(term.astype(np.uint64)), first), 1)
                norm = np.sqrt(np.add.reduceat(items.idf[term] ** 2, first))
                sign = np.where(mark >> np.uint64(63), 1, -1) / norm
                row = (mark % np.uint64(SUMS)).astype(np.int64)
                np.add.at(total, np.repeat(row * size, length) + term,
                          (np.repeat(sign, length) * items.idf[term]).astype(np.float32))
                n += len(parts)
        total = total.reshape(SUMS, size)
        for k in range(SUMS):
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([total[k].tobytes()]),
                                              pa.array([n if k == 0 else 0], pa.int64())], names=["row", "part", "n"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        n = 0
        for batch in batches:
            for k, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[k] = sums.get(k, 0) + np.frombuffer(part.as_py(), "<f4")
            n += sum(batch.column(2).to_pylist())
        for i, (k, row) in enumerate(sums.items()):
            yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([row.tobytes()]),
                                              pa.array([n if i == 0 else 0], pa.int64())], names=["row", "part", "n"])

    kind = "row int, part binary, n long"
    found = passages.mapInArrow(add, kind).repartition("row").mapInArrow(add_up, kind).toArrow()
    out = np.zeros((SUMS, size), np.float32)
    for k, part in zip(found["row"].to_pylist(), found["part"]):
        out[k] = np.frombuffer(part.as_py(), "<f4")
    return out, sum(found["n"].to_pylist())


def _latent_space(texts: DataFrame, items: Items, folder: str) -> np.ndarray:
    """The leading right singular vectors of the TF-IDF matrix of all distinct passages and the items."""
    sums, passages = _random_sums(_write_passages(texts, items, folder), items)
    own = items.vectors()
    # The items weigh as much as the passages, so that the space represents them.
    balance = np.float32(max(1, passages) / max(1, len(own)))
    rank = min(RANK, len(items.vocabulary))
    basis = np.random.default_rng(1).standard_normal((len(items.vocabulary), rank)).astype(np.float32)
    for _ in range(4):  # each turn brings the basis closer to the leading vectors
        basis = np.linalg.qr(sums.T @ (sums @ basis) + balance * (own.T @ (own @ basis)))[0]
    return np.ascontiguousarray(basis)


def _search(texts: DataFrame, items: Items, space: np.ndarray, result: str) -> None:
    """Write (key, item_id, overlap) of every text and item that match to ``result``."""
    model = texts.sparkSession.sparkContext.broadcast(
        (items, space * items.idf[:, None], _unit(items.vectors() @ space)))
    kind = texts.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, space, latent = model.value
        for batch in batches:
            out: list[tuple[int, int, float]] = []
            for number, value in enumerate(zip(*batch.columns[1:])):
                words, counts = _arrays(value, items)
                steps, first = items.steps(counts)
                places = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
                best: dict[int, float] = {}
                for start in range(0, len(steps), 1000):  # bounds the memory for long texts
                    some, begin = steps[start:start + 1001], first[start:start + 1001]
                    end = first[start + 1001] if start + 1001 < len(first) else len(words)
                    sums = np.add.reduceat(space[words[begin[0]:end]], begin - begin[0])
                    near = _unit(_pairs_of_steps(some, sums)) @ latent.T
                    candidates = np.argwhere(near >= CANDIDATE_COSINE)
                    if len(candidates):
                        present = np.zeros(len(items.vocabulary), bool)
                        present[words] = True
                    for passage, k in candidates:
                        _, item, answer = items.items[k]
                        if np.count_nonzero(present[item]) < PARAPHRASED * len(item):
                            continue  # too few of its words to match in any order
                        # The rest of the item may stand in the steps around.
                        around = -(-len(item) // STEP)
                        low, high = some[passage] - around, some[passage] + 1 + around
                        part = words[places[max(0, low)]:places[min(high, len(counts))]]
                        overlap = common_in_order(item, part) / len(item)
                        if overlap >= COPIED or overlap >= PARAPHRASED and (
                                common_in_order(answer, part) >= COPIED * len(answer)):
                            best[k] = max(best.get(k, 0), overlap)
                out += [(number, items.items[k][0], v) for k, v in best.items()]
            rows = pa.array([r[0] for r in out], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), pa.array([r[1] for r in out], pa.int64()),
                 pa.array([r[2] for r in out], pa.float64())], names=["key", "item_id", "overlap"])

    texts.mapInArrow(run, f"key {kind}, item_id long, overlap double").write.parquet(result)
    model.destroy()


def last_sentence(text: str | None) -> str:
    """An item's answer where none is given."""
    sentences = [s for s in re.split(r"[.!?]\s+|\n", text or "") if re.search(r"\w", s)]
    return sentences[-1] if sentences else ""


def find_leaks(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, item_id, overlap) for every document that holds an item of ``benchmark``.

    ``benchmark`` has item_id, text and, if known, answer; otherwise an item's
    last sentence is its answer. ``overlap`` is the share of the item's words
    that the document has in order. Letter case and punctuation don't count.
    NULL and empty texts, on either side, match nothing; repeated rows match
    each for themselves. Benchmarks over ``BLOCK_BYTES`` are searched in blocks.
    """
    spark = docs.sparkSession
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    listed = benchmark.select("item_id", "text", answer.alias("answer")).where("text IS NOT NULL")
    size = listed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    result, found = fresh_folder(spark, "leaks"), []
    for k in range(blocks):
        rows = listed.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        items = Items([(r.item_id, r.text, r.answer or last_sentence(r.text)) for r in rows])
        if items.items:
            found.append(f"{result}/{k}")
            with scratch_folder(spark, "benchmark") as folder:
                texts = _read_texts(docs, key, text, items, f"{folder}/texts")
                frequency, n = _frequencies(texts, items)
                items.weigh(frequency, n)
                space = _latent_space(texts, items, f"{folder}/passages")
                _search(texts, items, space, found[-1])
    if not found:
        return docs.select(key, F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("overlap")).where("false")
    return spark.read.parquet(*found).withColumnRenamed("key", key)
