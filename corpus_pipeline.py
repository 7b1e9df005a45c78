"""A corpus from raw documents to tokens, in stages that each write their result.

``STAGES`` lists the stages in order. A stage takes ``(spark, docs, folder)``
and returns the documents that it keeps, with the columns of the documents
table; the last returns the token digests. ``run`` applies them all.

NULL and empty texts fail the quality rules; later stages keep them. Repeated
rows count as copies. Any other columns pass through.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbook.llm import bpe, decontaminate, lines, neardup, quality
from fleetbook.llm.jobs import RANK_FILE
from fleetbook.session import fresh_folder
from fleetbook.tables import read_table

# Share of a text's characters that must be left once its repeated lines are gone.
LEAST_LEFT = 0.2


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    # The verdicts are kept without the texts, which would else be written a second time.
    keyed = docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text", "lang").alias("text")))
    rejected = quality.judge(keyed.select("_key", "text", "lang"), keep_text=False).where("NOT kept")
    return keyed.join(rejected.select("_key").distinct(), "_key", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that an earlier document has, and documents of which little or nothing is left.

    A text that loses over ``1 - LEAST_LEFT`` of its characters is a near copy
    of earlier ones, and the few lines that differ are no document.
    """
    own = {"n_lines": "_n_lines", "n_removed": "_n_removed"}  # names that the operator uses
    left = lines.drop_repeated_lines(docs.withColumnsRenamed(own).withColumn("_before", F.length("text")))
    emptied = F.trim(F.translate("text", "\n\t\r", "   ")) == ""
    gone = (F.col("n_removed") > 0) & (emptied | (F.length("text") < LEAST_LEFT * F.col("_before")))
    return (left.where(~F.coalesce(gone, F.lit(False))).drop(*own)
            .withColumnsRenamed({new: old for old, new in own.items()})
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with a key that also tells apart different texts of one id, or of none."""
    return docs.withColumn("_key", F.struct("doc_id", F.xxhash64("text").alias("text")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of every class of near-duplicates, and of equal rows one."""
    keyed = _keyed(docs)
    classes = neardup.near_duplicate_classes(keyed.select("_key", "text"), key="_key")
    later = F.max(F.col("_key") != F.col("class_id")).alias("later")
    known = classes.groupBy("_key").agg(later, (F.count(F.lit(1)) > 1).alias("repeated"))
    first = keyed.join(known, "_key").where(~F.col("later"))
    return (first.where(~F.col("repeated")).select(docs.columns)
            .unionByName(first.where("repeated").select(docs.columns).distinct()))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    keyed = _keyed(docs)
    leaks = decontaminate.find_leaks(keyed.select("_key", "text"), read_table(spark, folder, "benchmark"), key="_key")
    return keyed.join(leaks.select("_key").distinct(), "_key", "left_anti").select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document, with their count and digests."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    return bpe.encode_texts(docs.select("doc_id", "text"), ranks).drop("text")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``; each result is written and read again."""
    out = fresh_folder(spark, "corpus")
    docs = read_table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
