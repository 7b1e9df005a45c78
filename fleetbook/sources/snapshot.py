"""Snapshot objects: routing of snapshot files and typing of their objects.

A snapshot is a set of files named ``[schema].[table].json``, each holding the
objects of one table, one per line (``line_no`` keeps file order). Objects are
read with every property as text under its exact name; absent properties
are NULL and unknown ones are ignored; values are then typed by the table's
spec, so a bad value is a reason on its row rather than a failed job.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fleetbook.operators.integrity import conform, typed_value
from fleetbook.tables import SNAPSHOT_FILES, TableSpec

# Default file name pattern: [schema].[table].json with literal brackets.
DEFAULT_PATTERN = r"^\[(?<schema>[^\]]+)\]\.\[(?<table>[^\]]+)\]\.json$"
DEFAULT_FILTER = "*.json"


def _text_schema(spec: TableSpec) -> StructType:
    return StructType([StructField(f.name, StringType(), True) for f in spec.schema.fields])


def file_records(records: DataFrame, file_name: str) -> DataFrame:
    """The records of one snapshot file, one row per (file_name, line_no)."""
    return (records.where(F.col("file_name") == F.lit(file_name))
            .dropDuplicates(["file_name", "line_no"]))


def text_objects(records: DataFrame, spec: TableSpec) -> DataFrame:
    """``line_no`` and one text column per spec column, by exact property name."""
    parsed = records.select("line_no", F.from_json("record", _text_schema(spec)).alias("_fb_o"))
    return parsed.select("line_no", *[F.col("_fb_o").getField(c).alias(c) for c in spec.columns])


def conformed_snapshot(records: DataFrame, spec: TableSpec, key_required: bool = False,
                       file_name: str | None = None) -> DataFrame:
    """Typed rows of a table's snapshot file with their ``reasons``."""
    name = file_name or SNAPSHOT_FILES[spec.name]
    return conform(text_objects(file_records(records, name), spec), spec, keep=["line_no"],
                   key_required=key_required)


def snapshot_key_values(records: DataFrame, spec: TableSpec, file_name: str | None = None,
                        key: str | None = None) -> DataFrame:
    """``line_no`` and the key property of every object, converted (NULL when
    absent or not a number), whatever the object's other values."""
    name = file_name or SNAPSHOT_FILES[spec.name]
    k = key or spec.key[0]
    schema = StructType([StructField(k, StringType(), True)])
    rows = file_records(records, name).select(
        "line_no", "record", F.from_json("record", schema).getField(k).alias("_fb_k"))
    value, _ = typed_value(F.col("_fb_k"), spec.type_of(k))
    return rows.select("line_no", "record", value.alias(k))


def _glob_regex(glob: str) -> str:
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def route_files(records: DataFrame, filter_glob: str = DEFAULT_FILTER,
                pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """One row per file: routed when the whole name matches the glob and the
    pattern; schema and table from the pattern's named groups; record count."""
    # The pattern describes the whole name. Its groups are numbered as they open, named or not.
    plain = rf"\A(?:{pattern})\z"
    groups = re.compile(re.sub(r"\(\?<(?=\w)", "(?P<", pattern)).groupindex
    schema_group, table_group = groups["schema"], groups["table"]
    counts = records.groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
    name = F.col("file_name")
    routed = name.rlike(_glob_regex(filter_glob)) & name.rlike(plain)
    return counts.select(
        "file_name",
        F.when(routed, F.regexp_extract(name, plain, schema_group)).alias("schema_name"),
        F.when(routed, F.regexp_extract(name, plain, table_group)).alias("table_name"),
        routed.alias("routed"), "records")
