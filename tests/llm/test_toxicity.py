"""The toxicity classifier on held-out texts. All words here are made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetbook.llm import toxicity

SYLLABLES = ["ba", "lo", "ni", "tur", "sek", "mo", "ra", "vi"]


def sentence(rnd, n, marked):
    words = ["".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 4))) for _ in range(n)]
    for _ in range(2 if marked else 0):  # made-up insults: a fixed beginning and any end
        words.insert(rnd.randrange(len(words) + 1), "Zugra" + rnd.choice(SYLLABLES))
    return " ".join(words) + "."


@pytest.fixture(scope="module")
def labelled(spark):
    rnd = random.Random(8)
    rows = [(sentence(rnd, rnd.choice((5, 40, 300)), k % 5 == 0), int(k % 5 == 0)) for k in range(600)]
    rows += [rows[0]] * 20 + [(None, 0), ("", 0), ("no label", None), ("odd label", 7)]
    numbered = [(k, *row) for k, row in enumerate(rows)]
    return spark.createDataFrame(numbered, "doc_id long, text string, toxic int").cache()


def scores(docs, labelled):
    """Scores of ``docs`` by a classifier that learns from ``labelled``."""
    both = labelled.select("doc_id", "text").unionByName(
        docs.select(F.lit(None).cast("long").alias("doc_id"), "text"))
    return toxicity.score_toxicity(both, labelled).where("doc_id IS NULL").drop("doc_id")


def test_held_out_texts(spark, labelled):
    rnd = random.Random(9)
    rows = [(sentence(rnd, rnd.choice((5, 40, 300, 3000)), k % 2 == 0),) for k in range(100)]
    got = scores(spark.createDataFrame(rows, "text string"), labelled).collect()
    assert len(got) == 100 and all((r.score >= 0.5) == ("Zugra" in r.text) for r in got)


def test_odd_texts_have_scores(spark, labelled):
    long = "ba ni " * 400_000 + "zugralo zugrani"
    rows = [(None,), ("",), (" \n",), ("zugra" * 2 + " 日本",), (long,), (long,)]
    got = [r.score for r in scores(spark.createDataFrame(rows, "text string"), labelled).collect()]
    assert all(0 <= s <= 1 for s in got) and got[0] == got[1] < 0.5 and got[4] == got[5] >= 0.5


def test_without_rows(spark, labelled):
    none = labelled.limit(0)
    assert toxicity.score_toxicity(none, labelled).collect() == []
    clashing = labelled.withColumn("key", F.lit(1)).withColumn("Score", F.lit("old"))
    assert {r.score for r in toxicity.score_toxicity(clashing, none).collect()} == {0.5}


def test_slices_lose_no_ngram(monkeypatch):
    text = sentence(random.Random(2), 60, True)
    whole = toxicity._different(text)
    monkeypatch.setattr(toxicity, "_SLICE", 16)
    assert np.array_equal(whole, toxicity._different(text))
