"""Word differences between sources against a direct computation. All texts are made up for the test."""

import collections
import random
import re

import pytest

from fleetbook.llm.divergence import source_divergence

DOCS = "text string, lang string, source string, digest long, n string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows, least, top):
    """Every share of every term of every group, compared one by one."""
    small = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
    found, docs = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter)
    for text, lang, source, *_ in rows:
        lang, terms = lang or "", TERM.findall((text or "").translate(small))
        found[lang, source or ""].update(terms)
        docs[lang].update(set(terms))
    out = {}
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least]
        groups = {s: c for (g, s), c in found.items() if g == lang}
        groups[None] = sum(groups.values(), collections.Counter())
        p = {s: {t: 1 + 10 ** 9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
             for s, c in groups.items()}
        apart = {(a, b): {t: (p[a][t] - p[b][t]) ** 2 // (p[a][t] + p[b][t]) for t in kept} for a in p for b in p}
        for s in groups:
            if s is None:
                continue
            pairs = [(sum(apart[s, o].values()), o) for o in groups if o not in (s, None)]
            terms = [(apart[s, None][t], t) for t in kept if groups[s][t] and p[s][t] > p[None][t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                for rank, (value, item) in enumerate(sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most], 1):
                    out[lang, s, part, item] = (value, rank)
    return out


def table():
    rnd = random.Random(4)
    words = ["Ab", "aB", "ÄB", "äb", "日本", "x" * 30, "été", "zz", "c3d", "e-f", "Ünd", *(f"w{chr(97 + i)}" for i in range(14))]
    rows = [(" ".join(rnd.choices(words, k=rnd.choice((0, 3, 40)))), rnd.choice(("en", "de")), f"s{rnd.randrange(4)}")
            for _ in range(120)]
    rows += [rows[0]] * 5 + [(None, "en", "silent"), ("only here", "fr", None), ("", "fr", "b"), ("ab ab", None, None)]
    return [(*r, 1, "other columns") for r in rows]


@pytest.mark.parametrize("bits", [64, 3])
def test_equals_a_direct_computation(spark, bits):
    rows = table()
    got = source_divergence(spark.createDataFrame(rows, DOCS), least_docs=8, top_terms=4, digest_bits=bits).collect()
    assert {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in got} == expected(rows, 8, 4)
    assert len(got) == len({(r.lang, r.source, r.part, r.item) for r in got})


def test_terms_longer_than_a_slice(spark):
    long = "y" * (1 << 20) + "é"
    rows = [(f"a {long} b", "en", "s"), (long, "en", "t"), (f"{long} {long}!b", "en", "t")]
    frame = spark.createDataFrame(rows, "text string, lang string, source string")
    got = source_divergence(frame, least_docs=2).collect()
    assert {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in got} == expected(rows, 2, 10)


def test_empty_table(spark):
    assert source_divergence(spark.createDataFrame([], DOCS)).collect() == []
