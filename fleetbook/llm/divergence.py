"""How far the sources of each language differ in the words that they use.

Counts of terms travel as 64-bit digests. The text of a term is looked at again
only where its language keeps the term: the smallest and the largest text of a
digest differ if terms collide, and such digests are split by counting their
terms by text. Apart from that, text is joined back to the terms of the result.

All arithmetic is exact. A group of ``N`` occurrences gives a term that occurs
``n`` times the share ``p = 1 + floor(10^9 (n + 2) / (N + 2 V))``, ``V`` being
the number of terms that the language keeps, and shares ``p`` and ``q`` differ
by ``floor((p - q)^2 / (p + q))``.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetbook.llm.texts import SLICE, run_hashes
from fleetbook.session import fresh_folder

# A term is a run of ASCII letters and characters beyond ASCII, whose bytes are all from 0x80 on.
_TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Lower-cases letters and turns everything between terms into a space.
_FOLD = bytes(c | 32 if chr(c) in _CAPITALS else c if chr(c) in _SMALL or c >= 128 else 32 for c in range(256))
# Terms that a task adds up before it hands them on, and rows handed on at once.
_HELD, _ROWS = 2_000_000, 50_000
_KEY = ["lang", "digest", "split"]


def _digests(folded: bytes, bits: int) -> np.ndarray:
    """The digest of every term of a folded text, in order."""
    found, at = [], 0
    while at < len(folded):
        end = at + SLICE
        if end < len(folded):
            end = folded.rfind(b" ", at, end) + 1
            if not end:  # a term longer than a slice is hashed by itself
                end = folded.find(b" ", at + SLICE)
                end = len(folded) if end < 0 else end
                found.append(np.frombuffer(hashlib.blake2b(folded[at:end], digest_size=8).digest(), np.uint64))
                at = end
                continue
        b = np.frombuffer(folded[at:end], np.uint8)
        found.append(run_hashes(b, b == 32))
        at = end
    return ((np.concatenate(found) if found else np.zeros(0, np.uint64)) >> np.uint64(64 - bits)).view(np.int64)


def _folded(batch: pa.RecordBatch) -> Iterator[bytes]:
    return (text.as_buffer().to_pybytes().translate(_FOLD) for text in batch.column(0))


def _count_digests(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(lang, source, digest, docs, n): what the texts of a task hold."""
        held: dict[tuple, list] = defaultdict(list)
        size = 0

        def rows() -> Iterator[pa.RecordBatch]:
            for group, parts in held.items():
                digest, n = (np.concatenate([part[k] for part in parts]) for k in (0, 1))
                order = np.argsort(digest)
                digest, n = digest[order], n[order]
                first = np.flatnonzero(np.append(True, digest[1:] != digest[:-1]))
                columns = [digest[first], np.diff(np.append(first, len(digest))), np.add.reduceat(n, first)]
                for start in range(0, len(first), _ROWS):
                    part = [pa.array(c[start:start + _ROWS]) for c in columns]
                    yield pa.RecordBatch.from_arrays(
                        [*(pa.repeat(pa.scalar(name, pa.string()), len(part[0])) for name in group), *part],
                        names=["lang", "source", "digest", "docs", "n"])

        for batch in batches:
            for text, *group in zip(_folded(batch), *(c.to_pylist() for c in batch.columns[1:])):
                terms = np.unique(_digests(text, bits), return_counts=True)
                if len(terms[0]):
                    held[tuple(group)].append(terms)
                    size += len(terms[0])
                if size >= _HELD:
                    yield from rows()
                    held.clear()
                    size = 0
        yield from rows()

    return run


def _list_terms(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(lang, digest, term): the different terms of a batch."""
        for batch in batches:
            held = defaultdict(set)
            for text, lang in zip(_folded(batch), batch.column(1).to_pylist()):
                held[lang].update(text.split())
            for lang, terms in held.items():
                terms = list(terms)
                for start in range(0, len(terms), _ROWS):
                    part = terms[start:start + _ROWS]
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(pa.scalar(lang, pa.string()), len(part)), pa.array(_digests(b" ".join(part), bits)),
                         pa.array(part, pa.binary())], names=["lang", "digest", "term"])

    return run


def _share(n: Column, total: str) -> Column:
    """The share of a term that occurs ``n`` times in a group of ``total`` occurrences."""
    parts = F.lit(10 ** 9).cast("decimal(10,0)") * (n + 2).cast("decimal(27,0)")
    return F.call_function("div", parts, (F.col(total) + 2 * F.col("kept")).cast("decimal(20,0)")) + 1


def _apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _kept_terms(docs: DataFrame, least_docs: int, bits: int, folder: str) -> tuple[DataFrame, DataFrame]:
    """Counts (lang, source, digest, split, n, all_n) of the terms that a language keeps, and their texts.

    ``all_n`` counts the term in the whole language.
    ``split`` is empty unless terms of the language share the digest; then it is the term.
    """
    def written(rows: DataFrame, name: str) -> DataFrame:
        return _written(rows, f"{folder}/{name}")

    def kept(counts: DataFrame, *key: str) -> DataFrame:
        return counts.groupBy(*key).agg(F.sum("docs").alias("docs"), F.sum("n").alias("all_n")).where(
            F.col("docs") >= least_docs).drop("docs")

    # The tasks have added up their terms. Dealt by digest, those of a term are then added up in one file,
    # which leaves little to shuffle for the choice.
    sums = written(docs.select("text", "lang", "source").mapInArrow(
        _count_digests(bits), "lang string, source string, digest long, docs long, n long")
        .repartition("lang", "digest").groupBy("lang", "digest", "source").agg(
            F.sum("docs").alias("docs"), F.sum("n").alias("n")), "sums")
    chosen = written(kept(sums, "lang", "digest"), "kept")
    counts = written(sums.drop("docs").join(chosen, ["lang", "digest"]), "counts")
    texts = written(docs.select("text", "lang").mapInArrow(_list_terms(bits), "lang string, digest long, term binary")
                    .join(chosen, ["lang", "digest"], "left_semi")
                    .distinct().withColumn("term", F.col("term").cast("string")), "texts")
    shared = texts.groupBy("lang", "digest").agg(F.min("term").alias("first"), F.max("term").alias("last")).where(
        "first != last").select("lang", "digest")
    none = F.lit("").alias("split")
    if shared.isEmpty():
        return counts.select("*", none), texts.select("*", none)
    mixed = texts.join(shared, ["lang", "digest"], "left_semi").withColumn("split", F.col("term"))
    in_docs = (docs.withColumn("doc", F.monotonically_increasing_id())
               .select("doc", "lang", "source", F.explode(F.regexp_extract_all(
                   F.translate("text", _CAPITALS, _SMALL), F.lit(_TERM), F.lit(0))).alias("term"))
               .join(mixed, ["lang", "term"]).groupBy(*_KEY, "source", "doc").agg(F.count(F.lit(1)).alias("n")))
    again = written(in_docs.groupBy(*_KEY, "source").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("docs")), "split")
    right = kept(again, *_KEY)
    return (counts.join(shared, ["lang", "digest"], "left_anti").select("*", none)
            .unionByName(again.join(right, _KEY).drop("docs")),
            texts.join(shared, ["lang", "digest"], "left_anti").select("*", none)
            .unionByName(mixed.join(right, _KEY, "left_semi")))


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10,
                      digest_bits: int = 64) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source differs from the others of its language.

    Part ``pair`` names every other source of the language, with the sum of the
    differences over all terms that the language keeps, which are those in at
    least ``least_docs`` of its documents. Part ``term`` names the
    ``top_terms`` terms that the source uses more than its language as a whole.
    Greater values come first, and of equal ones the lesser item in the order
    of its UTF-8 bytes.

    NULL texts, languages and sources count as empty ones. A source without
    terms still has its pairs; a language that keeps no term has pairs of value
    0. Repeated rows count as often as they occur. Other columns are ignored.
    Digests of fewer bits collide more often, which costs time and changes nothing.
    """
    blank = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")]
    docs = docs.select(*blank)
    folder = fresh_folder(docs.sparkSession, "divergence")
    counts, texts = _kept_terms(docs, least_docs, digest_bits, folder)

    kept = texts.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("used"))
    zero = F.lit(0).cast("long")
    of_langs = totals.groupBy("lang").agg(F.sum("total").alias("all_total")).join(kept, "lang")
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .join(of_langs, "lang", "left").select("lang", "source", *[
                  F.coalesce(c, zero).alias(c) for c in ("total", "used", "all_total", "kept")])
              # Without terms there is no share, and nothing to add up.
              .withColumn("rest", F.when(F.col("kept") > 0, _share(zero, "total"))))
    groups = _written(groups, f"{folder}/groups")
    shares = counts.join(groups, ["lang", "source"]).select(
        *_KEY, "source", "rest", _share(F.col("n"), "total").alias("p"), _share(F.col("all_n"), "all_total").alias("q"))

    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = _pair_sums(shares.drop("q"), groups).withColumn("rank", ranked)

    near_top = F.rank().over(Window.partitionBy("lang", "source").orderBy(F.desc("value")))
    terms = (shares.where("p > q").withColumn("value", _apart(F.col("p"), F.col("q")))
             .withColumn("rank", near_top).where(F.col("rank") <= top_terms)
             .join(texts, _KEY).select("lang", "source", F.col("term").alias("item"), "value")
             .withColumn("rank", ranked).where(F.col("rank") <= top_terms))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("part", F.lit("pair")).select(columns)
            .unionByName(terms.withColumn("part", F.lit("term")).select(columns)))


def _pair_sums(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the summed differences of every two sources of a language.

    A source gives all terms that it doesn't use the same share. Its used terms
    are therefore compared with the other's unused share once per count, and
    only terms that both use are paired, to put the difference right there.
    """
    used = shares.groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("terms"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("other_rest"))
    one_sided = (used.join(other, "lang").where("source != item").groupBy("lang", "source", "item")
                 .agg(F.sum(F.col("terms") * _apart(F.col("p"), F.col("other_rest"))).alias("value")))
    one_sided = one_sided.unionByName(one_sided.select("lang", F.col("item").alias("source"),
                                                       F.col("source").alias("item"), "value"))

    # The sources that use a term, in order, each with those after it; there are no more than the language has.
    users = F.sort_array(F.collect_list(F.struct("source", "p", "rest")))
    later = F.slice("users", F.col("at") + 2, F.greatest(F.size("users") - F.col("at") - 1, F.lit(0)))
    p, q, rest, other_rest = (F.col(c) for c in ("a.p", "b.p", "a.rest", "b.rest"))
    both = (shares.groupBy(*_KEY).agg(users.alias("users"))
            .select("lang", "users", F.posexplode("users").alias("at", "a"))
            .select("lang", "a", F.explode(later).alias("b"))
            .groupBy("lang", F.col("a.source").alias("source"), F.col("b.source").alias("item")).agg(F.sum(
                _apart(p, q) - _apart(p, other_rest) - _apart(rest, q) + _apart(rest, other_rest)).alias("value")))
    both = both.unionByName(both.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))

    unused = (groups.join(groups.select("lang", F.col("source").alias("item"), F.col("rest").alias("other_rest"),
                                        F.col("used").alias("other_used")), "lang").where("source != item")
              .select("lang", "source", "item", F.coalesce(
                  (F.col("kept") - F.col("used") - F.col("other_used")) * _apart(F.col("rest"), F.col("other_rest")),
                  F.lit(0)).alias("value")))
    return (unused.unionByName(one_sided).unionByName(both)
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
