"""Every stage of the corpus pipeline on a few documents; all texts are made up for the tests."""

import os
import random

import pytest

import corpus_pipeline as pipeline
from fleetbook.session import fresh_folder, hadoop_path

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, kept string, n_removed string"
WORDS = ("the river runs past old houses and small gardens where people talk about weather trains bread music "
         "letters winter boats markets stones bridges teachers doctors evening light over green hills").split()


def text_of(seed, lines=12):
    """Lines of ordinary words, so that all texts look like one language."""
    rnd = random.Random(seed)
    return "\n".join(" ".join(rnd.choices(WORDS, k=14)) for _ in range(lines))


def table(spark, texts):
    rows = [(k, t, "en", "web", len(t or ""), "own", None) for k, t in texts]
    return spark.createDataFrame(rows, COLUMNS)


@pytest.fixture(scope="module")
def benchmark(spark):
    folder = fresh_folder(spark, "test-benchmark")
    spark.createDataFrame([(1, text_of(1000, 2))], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return folder


def ids(docs):
    return sorted((r.doc_id for r in docs.collect()), key=str)


def test_quality_stage_keeps_good_texts_and_all_columns(spark, benchmark):
    docs = table(spark, [*((k, text_of(k)) for k in range(30)), (90, None), (91, ""), (92, "too short"),
                         (93, "buy now " * 200), (0, text_of(0)), (None, text_of(31))])
    kept = pipeline.keep_good_documents(spark, docs, benchmark)
    assert kept.schema == docs.schema
    assert ids(kept) == sorted([0, *range(30), None], key=str)
    assert {r.kept for r in kept.collect()} == {"own"}


def test_line_stage_leaves_no_fragments_of_near_copies(spark, benchmark):
    first = text_of(1, 20)
    near = first.rsplit("\n", 1)[0] + "\n" + text_of(2, 1)
    half = "\n".join(first.split("\n")[:10]) + "\n" + text_of(3, 10)
    docs = table(spark, [(1, first), (2, near), (3, half), (4, None), (5, ""), (6, first)])
    left = pipeline.drop_repeated_lines(spark, docs, benchmark)
    assert left.schema == docs.schema
    assert {r.doc_id: r.text for r in left.collect()} == {
        1: first, 3: "\n".join(half.split("\n")[10:]), 4: None, 5: ""}
    assert all(r.n_chars == len(r.text or "") for r in left.collect() if r.text is not None)


def test_near_duplicate_stage_keeps_the_first_of_each_group(spark, benchmark):
    first = text_of(1, 40)
    near = first.rsplit("\n", 1)[0] + "\n" + text_of(2, 1)
    docs = table(spark, [(3, first), (5, near), (7, first), (3, first), (8, text_of(3)), (9, None)])
    left = pipeline.keep_one_of_near_duplicates(spark, docs, benchmark)
    assert left.schema == docs.schema and ids(left) == [3, 8, 9]


def test_benchmark_stage_drops_documents_with_an_item(spark, benchmark):
    leak = text_of(4, 5) + "\n" + text_of(1000, 2) + "\n" + text_of(5, 5)
    docs = table(spark, [(1, text_of(6)), (2, leak), (3, None), (4, "")])
    left = pipeline.drop_benchmark_leaks(spark, docs, benchmark)
    assert left.schema == docs.schema and ids(left) == [1, 3, 4]


def test_whole_pipeline_and_what_it_leaves_behind(spark, benchmark):
    root = fresh_folder(spark, "test-documents")
    texts = [(k, text_of(k)) for k in range(30)]
    table(spark, [*texts, (40, texts[3][1]), (41, None)]).write.parquet(f"{root}/documents.parquet")
    spark.read.parquet(f"{benchmark}/benchmark.parquet").write.parquet(f"{root}/benchmark.parquet")
    before = set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:")))
    assert ids(pipeline.run(spark, root)) == sorted(range(30), key=str)
    new = set(os.listdir(spark.sparkContext.getCheckpointDir().removeprefix("file:"))) - before
    # Results of the stages stay, intermediate tables don't.
    assert {n.rsplit("-", 1)[0] for n in new if len(n.rsplit("-", 1)[-1]) == 32} == {
        "corpus", "quality", "removed-lines", "near-duplicate-classes", "leaks"}
    assert hadoop_path(spark, root)[0].exists(hadoop_path(spark, root)[1])


def test_stages_take_an_empty_table(spark, benchmark):
    docs = table(spark, []).coalesce(1)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, benchmark).count() == 0
