"""Near-duplicate documents by ProbMinHash sketches of weighted word shingles.

A text is the set of its runs of five words, each weighted by how often it
occurs (damped by a logarithm). Every shingle sends arrivals to the registers
of the sketch at a rate that equals its weight, and a register keeps the
shingle that arrives first; so two sketches agree in a register with a
probability that equals the texts' probability Jaccard similarity.

Texts that agree in all registers of a band meet in a bucket. A bucket's pairs
are never all built: its members are first compared with its most central
text, and only texts that this leaves apart are compared with the others.
Every link is verified on the shingles themselves, and linked texts form a
class.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetbook.llm.texts import mix, shingle_hashes, word_hashes
from fleetbook.operators.graph import star_components
from fleetbook.session import fresh_folder, scratch_folder

SHINGLE = 5
SIMILARITY = 0.8
REGISTERS = 64
BAND_ROWS = 4
# Of 64 registers, pairs with a similarity of 0.8 agree in 52 on average; under 38 are one in a million.
LEAST_AGREEING = 38
# Shingles sketched at once.
_BATCH = 400_000
# Texts of a bucket that a task holds at once.
_BLOCK = 256
# Below this plain similarity no damped weights make two texts similar.
_LEAST_PLAIN = 0.4


def weighted_shingles(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of a text's shingles and their weights."""
    hashes = np.sort(shingle_hashes(word_hashes(text), SHINGLE))
    new = np.ones(len(hashes), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    at = np.flatnonzero(new)
    return hashes[at], 1 + np.log(np.diff(at, append=len(hashes)))


def sketches(shingles: np.ndarray, weights: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Sketches of several texts, a row each; ``sizes`` says how many shingles belong to each.

    A register holds the low 32 bits of the shingle that arrives first. A
    shingle stops as soon as its latest arrival is behind those of all
    registers, since its later ones cannot win any.
    """
    texts = len(sizes)
    base = np.repeat(np.arange(texts), sizes) * REGISTERS
    winner = np.zeros(texts * REGISTERS, np.uint32)
    best = np.full(texts * REGISTERS, np.inf)
    time, k = np.zeros(len(shingles)), 0
    while len(shingles):
        k += 1
        random = mix(shingles, k)
        time = time - np.log((random >> np.uint64(11)) * 2.0 ** -53 + 2.0 ** -54) / weights
        register = base + (mix(random) % np.uint64(REGISTERS)).astype(np.int64)
        np.minimum.at(best, register, time)
        first = time == best[register]
        winner[register[first]] = shingles[first].astype(np.uint32)
        live = time < best.reshape(texts, REGISTERS).max(axis=1)[base // REGISTERS]
        shingles, weights, time, base = shingles[live], weights[live], time[live], base[live]
    return winner.reshape(texts, REGISTERS)


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two weighted sets, each sorted hashes and weights.

    The sum over common shingles d of 1 / sum over all e of
    max(a_e / a_d, b_e / b_d); for equal weights, the Jaccard similarity.
    """
    common, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    x, y = a[1][i].astype(float), b[1][j].astype(float)
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    only_a, only_b = a[1].sum() - x.sum(), b[1].sum() - y.sum()
    # Behind d in this order a's share of a shingle counts, before it b's.
    from_a = x.sum() - np.cumsum(x) + only_a + x
    from_b = np.cumsum(y) - y + only_b
    return float((1 / (from_a / x + from_b / y)).sum())


def similar(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> bool:
    """Whether two texts are near-duplicates, by weighted shingles or by plain ones."""
    if probability_jaccard(a, b) >= SIMILARITY:
        return True
    common = len(np.intersect1d(a[0], b[0], assume_unique=True))
    return common >= SIMILARITY * (len(a[0]) + len(b[0]) - common) > 0


def text_digest(text: str) -> bytes:
    """Digest of a text's words; texts that differ only in white space are equal."""
    return hashlib.md5(b" ".join(text.encode("utf-8", "surrogatepass").split())).digest()


def _band_keys(found: np.ndarray) -> np.ndarray:
    """One hash for each band of registers; different bands never share one on purpose."""
    bands = found.reshape(len(found), -1, BAND_ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for k in range(BAND_ROWS):
        keys = mix(keys ^ bands[:, :, k], k)
    return keys.astype(np.int64)


def _packed(found: np.ndarray) -> np.ndarray:
    """Four bits of every register, sixteen registers to a number."""
    shifts = np.arange(0, 64, 4, dtype=np.uint64)
    return ((found.astype(np.uint64) & np.uint64(15)).reshape(len(found), 4, 16) << shifts).sum(
        axis=2, dtype=np.uint64).astype(np.int64)


def _sketched(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, digest, bands, c0-c3) of every row whose text isn't NULL."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = size = 0
            digests: list[bytes] = []
            held: list[tuple[np.ndarray, np.ndarray]] = []
            for row, value in enumerate(batch.column(1)):
                value = value.as_py()
                digests.append(text_digest(value))
                held.append(weighted_shingles(value))
                size += len(held[-1][0])
                if size >= _BATCH or len(held) >= 2000 or row + 1 == batch.num_rows:
                    found = sketches(*(np.concatenate(x) for x in zip(*held)), [len(s) for s, _ in held])
                    codes = _packed(found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(start, len(held)), pa.array(digests, pa.binary()),
                         pa.array(list(_band_keys(found)), pa.list_(pa.int64())),
                         *(pa.array(codes[:, k]) for k in range(4))],
                        names=["key", "digest", "bands", "c0", "c1", "c2", "c3"])
                    start, size, digests, held = row + 1, 0, [], []

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).where("text IS NOT NULL")
    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {kind}, digest binary, bands array<long>, c0 long, c1 long, c2 long, c3 long")


def _agreeing(a: str, b: str) -> Column:
    """In how many registers two packed sketches agree."""
    differing = F.lit(0)
    for k in range(4):
        x = F.col(f"{a}.c{k}").bitwiseXOR(F.col(f"{b}.c{k}"))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x1111111111111111))
        differing = differing + F.bit_count(x)
    return REGISTERS - differing


def _verified(pairs: DataFrame, shingles: DataFrame) -> DataFrame:
    """The pairs ``(src, dst)`` whose texts are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for raw in zip(*batch.columns[2:]):
                a, n, b, m = (np.frombuffer(x.as_py(), t) for x, t in zip(raw, ("<u4", "<f4") * 2))
                keep.append(similar((a, n), (b, m)))
            yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    side = lambda end: shingles.select(F.col("digest").alias(end), F.col("hashes").alias(f"{end}_h"),
                                       F.col("weights").alias(f"{end}_w"))
    both = pairs.join(side("src"), "src").join(side("dst"), "dst")
    return both.select("src", "dst", "src_h", "src_w", "dst_h", "dst_w").mapInArrow(run, "src binary, dst binary")


def _shingles_of(docs: DataFrame, text: str, wanted: DataFrame) -> DataFrame:
    """(digest, hashes, weights) of the wanted texts, once each; hashes are cut to 32 bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for digest, value in zip(batch.column(0), batch.column(1)):
                hashes, weights = weighted_shingles(value.as_py())
                short, at = np.unique(hashes.astype("<u4"), return_index=True)
                rows.append((digest.as_py(), short.tobytes(), weights[at].astype("<f4").tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in zip(*rows)],
                                             names=["digest", "hashes", "weights"])

    return wanted.join(docs.select("key", F.col(text).cast("string").alias("text")), "key").select(
        "digest", "text").mapInArrow(run, "digest binary, hashes binary, weights binary")


def _linked_in_blocks(members: DataFrame, shingles: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` between different parts of a bucket.

    ``members`` has (bucket, digest, part). The texts outside a bucket's
    largest part are dealt into blocks of about ``_BLOCK``; a task holds one
    block and lets all texts of the bucket pass by.
    """
    parts = members.groupBy("bucket", "part").agg(F.count(F.lit(1)).alias("n"))
    buckets = parts.groupBy("bucket").agg(F.max(F.struct("n", "part"))["part"].alias("largest"),
                                          (F.sum("n") - F.max("n")).alias("apart")).where("apart > 0")
    blocks = F.ceil(F.col("apart") / _BLOCK).cast("int")
    open_ = members.join(buckets, "bucket").withColumn("blocks", blocks)
    held = open_.where("part != largest").select(
        "bucket", F.pmod(F.xxhash64("digest"), "blocks").cast("int").alias("block"), F.lit(0).alias("turn"),
        "digest", "part")
    passing = open_.select("bucket", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
                           F.lit(1).alias("turn"), "digest", "part")
    rows = held.unionByName(passing).join(shingles, "digest").select(
        "bucket", "block", "turn", "digest", "part", "hashes", "weights")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, block, index = None, [], None
        for batch in batches:
            links = []
            for row in zip(*batch.columns):
                bucket, number, turn, digest, part, hashes, weights = (v.as_py() for v in row)
                text = np.frombuffer(hashes, "<u4"), np.frombuffer(weights, "<f4")
                if (bucket, number) != at:
                    at, block, index = (bucket, number), [], None
                if turn == 0:
                    block.append((digest, part, text))
                    continue
                if not block:
                    continue
                if index is None:
                    owners = np.repeat(np.arange(len(block)), [len(t[0]) for _, _, t in block])
                    every = np.concatenate([t[0] for _, _, t in block])
                    order = np.argsort(every, kind="stable")
                    index = (every[order], owners[order], np.array([len(t[0]) for _, _, t in block]),
                             np.array([t[1].max() > 1 for _, _, t in block]))
                every, owners, sizes, repeats = index
                low, high = np.searchsorted(every, text[0]), np.searchsorted(every, text[0], "right")
                n = high - low
                hits = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
                common = np.bincount(owners[hits], minlength=len(block))
                plain = common / (sizes + len(text[0]) - common)
                close = plain >= SIMILARITY
                # Weights only matter where a text repeats a shingle.
                for k in np.flatnonzero(~close & (plain >= _LEAST_PLAIN) & (repeats | (text[1].max() > 1))):
                    close[k] = probability_jaccard(text, block[k][2]) >= SIMILARITY
                links += [(min(digest, other), max(digest, other))
                          for other, its_part, _ in (block[k] for k in np.flatnonzero(close)) if its_part != part]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in links], pa.binary()) for k in (0, 1)], names=["src", "dst"])

    return (rows.repartition("bucket", "block").sortWithinPartitions("bucket", "block", "turn")
            .mapInArrow(run, "src binary, dst binary").distinct())


def near_duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``(key, class_id)`` for every row: texts linked by near-duplicates share a class.

    ``class_id`` is the smallest key of the class. Texts with the same words
    are copies whatever their length; those under five words have no other
    near-duplicates, and texts without a word are copies of each other. A NULL
    text is unknown, so it forms a class of its own. Repeated rows are copies.
    A key that repeats with different texts, or is NULL, still gets a row for
    each, with the class of that row's text. Other columns are ignored.
    """
    spark, named = docs.sparkSession, key
    docs = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    key, text = "key", "text"
    result = fresh_folder(spark, "near-duplicate-classes")
    with scratch_folder(spark, "near-duplicates") as folder:
        def written(name: str, rows: DataFrame) -> DataFrame:
            rows.write.parquet(f"{folder}/{name}")
            return spark.read.parquet(f"{folder}/{name}")

        rows = written("sketches", _sketched(docs, key, text))
        # One row for each different text; the rest of the work is on these.
        codes = ["c0", "c1", "c2", "c3"]
        texts = rows.groupBy("digest").agg(F.min("key").alias("key"), F.any_value("bands").alias("bands"),
                                           *[F.max(c).alias(c) for c in codes])
        spread = texts.select("digest", "key", *codes, F.explode("bands").alias("bucket"))
        sizes = spread.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
        members = written("members", spread.join(sizes, "bucket"))
        # A text that many others resemble shares more and larger buckets with them than these do with each other.
        central = members.groupBy("digest").agg(F.sum("size").alias("score"))
        members = written("scored", members.join(central, "digest"))
        one = F.struct("digest", *codes)
        leaders = members.groupBy("bucket").agg(F.max(F.struct("score", one.alias("one")))["one"].alias("b"))
        near = _agreeing("a", "b") >= LEAST_AGREEING
        ends = [F.least("a.digest", "b.digest").alias("src"), F.greatest("a.digest", "b.digest").alias("dst")]
        first = written("first", members.select("bucket", one.alias("a")).join(leaders, "bucket")
                        .where(near & (F.col("a.digest") != F.col("b.digest"))).select(*ends).distinct())
        shingles = written("shingles", _shingles_of(
            docs, text,
            members.select("digest", "key").distinct()))
        links = written("links", _verified(first, shingles))
        # What a bucket's leader left apart is compared with all its other texts.
        joined = star_components(links).withColumnRenamed("src", "digest").withColumnRenamed("dst", "part")
        parted = written("parted", members.where("size > 2").join(joined, "digest", "left").select(
            "bucket", "digest", F.coalesce("part", "digest").alias("part")))
        links = links.unionByName(written("more-links", _linked_in_blocks(parted, shingles)))
        joined = star_components(links).withColumnRenamed("src", "digest").withColumnRenamed("dst", "part")
        classed = rows.select("key", "digest").join(joined, "digest", "left").select(
            "key", F.coalesce("part", "digest").alias("part"))
        smallest = classed.groupBy("part").agg(F.min("key").alias("class_id"))
        unknown = docs.where(F.col(text).isNull()).select(F.col(key).alias("key"), F.col(key).alias("class_id"))
        classed.join(smallest, "part").select("key", "class_id").unionByName(unknown).write.parquet(result)
    return spark.read.parquet(result).withColumnRenamed("key", named)
