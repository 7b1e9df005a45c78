"""JSON array files of any size, read by many tasks.

Spark cuts a file at closing braces, wherever a byte range begins. Whether a
brace ends an object depends on all text before it: on the quotes, which tell
if it stands in a string, and on the brackets, which tell how deep. Each range
therefore adds up its own quotes and brackets, the sums of earlier ranges give
the state in which a range begins, and only objects with braces of their own
are put together from several pieces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetbook.session import fresh_folder

_RANGE = ["file_name", "block"]


def _file_name() -> Column:
    """The name of a row's file; the metadata has it URL-encoded, but for a literal ``+``."""
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))


def _reader(spark: SparkSession, filter_glob: str, recursive: bool):
    return spark.read.option("pathGlobFilter", filter_glob).option("recursiveFileLookup", str(recursive).lower())


def list_files(spark: SparkSession, folder: str, filter_glob: str = "*", recursive: bool = False) -> DataFrame:
    """``file_name`` of every file, empty arrays included."""
    return _reader(spark, filter_glob, recursive).format("binaryFile").load(folder).select(_file_name().alias("file_name"))


def _before(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier pieces of the file."""
    ranges = rows.groupBy(*_RANGE).agg(F.sum(value).alias("_sum")).select(*_RANGE, F.coalesce(F.sum("_sum").over(
        Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_earlier"))
    within = F.sum(value).over(Window.partitionBy(*_RANGE).orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    return rows.join(ranges, _RANGE).withColumn(name, F.col("_earlier") + F.coalesce(within, F.lit(0))).drop("_earlier")


def _depth(parts: Column, odd: int) -> Column:
    """How much deeper the brackets in every second part lead; closing braces are no part of a piece."""
    text = F.array_join(F.filter(parts, lambda _, i: i % 2 == odd), "")
    opened, closed = (F.length(text) - F.length(F.translate(text, c, "")) for c in ("{[", "]"))
    return opened - closed


def read_arrays(spark: SparkSession, folder: str, filter_glob: str = "*.json", recursive: bool = False) -> DataFrame:
    """``(file_name, line_no, record)``: the objects of every array file, numbered from 1, as they were written.

    Each file holds one JSON array of objects; white space between them doesn't
    matter. A file with an empty array has no rows.
    """
    parts = F.split(F.regexp_replace("value", r"(?s)\\.", ""), '"', -1)
    pieces = _reader(spark, filter_glob, recursive).text(folder, lineSep="}").select(
        _file_name().alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"), "value").select(
            "*", (F.size(parts) - 1).alias("quotes"), _depth(parts, 0).alias("outside"), _depth(parts, 1).alias("inside"))
    path = fresh_folder(spark, "array-pieces")
    pieces.write.parquet(path)
    pieces = _before(spark.read.parquet(path), "quotes", "open_quotes")
    in_string = F.col("open_quotes") % 2 == 1
    closes = (F.col("open_quotes") + F.col("quotes")) % 2 == 0  # the brace after the piece stands outside strings
    pieces = pieces.withColumn("closes", closes).withColumn(
        "deeper", F.when(in_string, F.col("inside")).otherwise(F.col("outside")) - F.col("closes").cast("int"))
    pieces = _before(pieces, "deeper", "depth").withColumn(
        "ends", (F.col("closes") & (F.col("depth") + F.col("deeper") == 1)).cast("int"))
    pieces = _before(pieces, "ends", "number")

    whole = (F.col("ends") == 1) & (F.col("depth") <= 1)
    joined = pieces.where(~whole).groupBy("file_name", "number").agg(
        F.max("ends").alias("ends"), F.array_sort(F.collect_list(F.struct("block", "at", "value"))).alias("parts"))
    text = F.array_join(F.transform("parts", lambda p: p["value"]), "}")
    objects = pieces.where(whole).select("file_name", "number", "value").unionByName(
        joined.where("ends = 1").select("file_name", "number", text.alias("value")))
    return objects.select("file_name", (F.col("number") + 1).cast("bigint").alias("line_no"), F.concat(
        F.regexp_replace("value", r"^[\s,\[\x{FEFF}]+", ""), F.lit("}")).alias("record"))
