"""The corpus operators applied to the tables of a folder, with production parameters.

Each job takes ``(spark, folder)``, reads whole tables and returns its full
result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbook.llm import bpe, chat, decontaminate, divergence, lines, neardup, quality, scoring, sharding, toxicity, warc
from fleetbook.session import fresh_folder
from fleetbook.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality features of every document and whether the rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality.judge(docs, keep_text=False).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "log_perplexity")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a new WARC archive and describe the records read back from it."""
    archive = fresh_folder(spark, "warc")
    warc.write_archive(read_table(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of every document's encoding and of what it decodes to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return bpe.encode_texts(docs, ranks, keep_ids=False).drop("text")


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by its likeness to those labelled good and not toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    good = read_table(spark, folder, "labels").where("quality = 1 AND toxic = 0").select("doc_id")
    return scoring.score_texts(docs, docs.join(good, "doc_id", "left_semi")).drop("text")


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered once from each participant's perspective."""
    return chat.render_perspectives(read_table(spark, folder, "conversations"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Put all documents into 40 shards of nearly equal size."""
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    sizes = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(body) + 16).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    return sharding.shard_rows(sizes, "doc_id", "size", 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return lines.drop_repeated_lines(docs)


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return neardup.near_duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return decontaminate.find_leaks(read_table(spark, folder, "documents").select("doc_id", "text"),
                                    read_table(spark, folder, "benchmark"))


def source_word_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's words differ from those of the other sources of its language."""
    return divergence.source_divergence(read_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out of training, to measure by."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out).select("doc_id", "toxic")
    scored = toxicity.score_toxicity(docs, labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
