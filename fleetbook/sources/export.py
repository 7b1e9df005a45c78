"""Snapshot sinks: JSON objects and JSON-lines folders, XML rows.

Snapshot values: NULL columns are omitted, timestamps are
``yyyy-MM-ddTHH:mm:ss`` with fractional seconds only when non-zero, dates
``yyyy-MM-dd``, decimals are JSON numbers with their scale and text is kept
as it is. Every write is one distributed job per table; no row passes
through the Spark driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetbook.functions.text import json_ready, value_text, xml_escape
from fleetbook.runs import Run


def snapshot_json(df: DataFrame, key: str) -> DataFrame:
    """``(key, json)``: each row as the JSON object a snapshot file holds."""
    ready = json_ready(df)
    return ready.select(F.col(key), F.to_json(F.struct(*ready.columns)).alias("json"))


EXPORT_STATUS = StructType([StructField("table_name", StringType()),
                            StructField("rows", LongType()),
                            StructField("error", StringType())])


def export_tables(spark: SparkSession, tables: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Snapshot every table to a folder ``<name>/`` of JSON lines, and publish
    the folders below ``out_root`` together (``runs.latest`` names where they
    are). A failing table is reported with its error and the rest still run. An
    empty table writes an empty snapshot folder. A rerun writes every table
    anew, so it reports what the tables hold now."""
    run, status = Run(spark, out_root), []
    for name, df in tables.items():
        try:
            status.append((name, run.write(json_ready(df), name, "json"), None))
        except Exception as exc:
            message = str(exc).strip().splitlines()[0] if str(exc).strip() else type(exc).__name__
            status.append((name, None, message))
    run.publish()
    return spark.createDataFrame(status, EXPORT_STATUS)


def read_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON-lines snapshot folder back with the table's schema."""
    return (spark.read.schema(schema)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .option("mode", "FAILFAST").json(path))


def attributes(df: DataFrame, names: Sequence[tuple[str, str]] | None = None,
               breaks: bool = False) -> F.Column:
    """Space-separated ``name="value"`` pairs of the non-NULL columns, in
    order; ``names`` maps columns to attribute names (default: the same).
    ``breaks`` escapes tabs and line breaks."""
    types = {f.name: f.dataType for f in df.schema.fields}
    pairs = names or [(c, c) for c in df.columns]

    def shown(c):
        # Only text can hold characters that need escaping.
        text = value_text(c, types[c])
        return xml_escape(text, breaks) if isinstance(types[c], StringType) else text
    parts = [F.when(F.col(c).isNotNull(), F.concat(F.lit(f'{a}="'), shown(c), F.lit('"')))
             for c, a in pairs]
    return F.concat_ws(" ", *parts)


def xml_element(tag: str, attrs: F.Column, empty: bool = True) -> F.Column:
    """``<tag a="..."/>`` (or an opening tag when not ``empty``)."""
    close = "/>" if empty else ">"
    return F.when(attrs == "", F.lit(f"<{tag}{close}")).otherwise(
        F.concat(F.lit(f"<{tag} "), attrs, F.lit(close)))


def xml_rows(df: DataFrame, key: str, tag: str = "row") -> DataFrame:
    """``(key, xml)``: one element per row, its non-NULL columns as attributes."""
    return df.select(F.col(key), xml_element(tag, attributes(df)).alias("xml"))


def write_xml_rows(rows: DataFrame, path: str) -> None:
    """Write the ``xml`` column as text lines, one element per line."""
    rows.select("xml").write.text(path)


def write_xml_rows_with_spark(df: DataFrame, path: str, row_tag: str = "row",
                              root_tag: str = "rows") -> None:
    """Spark's XML writer with every column as an attribute (prefixed ``_``):
    one root element per part file wrapping one ``row_tag`` element per row."""
    renamed = json_ready(df).select(*[F.col(c).alias(f"_{c}") for c in df.columns])
    renamed.write.format("xml").options(rowTag=row_tag, rootTag=root_tag, attributePrefix="_").save(path)


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str,
                    lower: int, upper: int, partitions: int, properties=None) -> DataFrame:
    """Full scan of a database table split into ``partitions`` range reads on
    an integer key, so no single task reads the whole table."""
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions,
                           properties=properties or {})
