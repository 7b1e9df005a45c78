"""Back up tables as snapshots and prove that the files hold what the tables do."""

from __future__ import annotations

import fnmatch
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbook.functions.text import json_ready
from fleetbook.runs import Run
from fleetbook.sources.export import read_snapshot

# Parts of the key range that are compared by fingerprint before any row is joined.
_PARTS = 4096


def _hashed(rows: DataFrame) -> DataFrame:
    """``(id, part, a, b)``: the first column of every row and two hashes of all its columns."""
    columns = [F.col(f"`{c}`") for c in rows.columns]
    # A hash skips NULLs, so where they stand is hashed too.
    nulls = F.concat(*[F.when(c.isNull(), "0").otherwise("1") for c in columns])
    return rows.select(columns[0].alias("id"), F.pmod(F.xxhash64(columns[0]), F.lit(_PARTS)).alias("part"),
                       F.xxhash64(*columns, nulls).alias("a"), F.xxhash64(F.lit(7), nulls, *columns).alias("b"))


def count_changes(table: DataFrame, other: DataFrame) -> int:
    """How many inserts, updates and deletes make ``table`` equal to ``other``, matched by the first column.

    The order of rows doesn't matter, and repeated rows count. Both sides are
    first summed up by part of the key range; only parts that differ are
    compared row by row.
    """
    left, right = _hashed(table), _hashed(other)

    def sums(rows: DataFrame, sign: int) -> DataFrame:
        return rows.groupBy("part").agg(F.lit(sign) * F.count(F.lit(1)), *[
            F.lit(sign) * F.sum(F.col(c).cast("decimal(20,0)")) for c in "ab"]).toDF("part", "n", "a", "b")

    parts = sums(left, 1).unionByName(sums(right, -1)).groupBy("part").agg(*[F.sum(c).alias(c) for c in "nab"]).where(
        "n != 0 OR a != 0 OR b != 0").select("part")
    if parts.isEmpty():
        return 0
    both = (left.withColumn("sign", F.lit(1)).unionByName(right.withColumn("sign", F.lit(-1)))
            .join(F.broadcast(parts), "part", "left_semi"))  # at most _PARTS numbers
    surplus = both.groupBy("id", "a", "b").agg(F.sum("sign").alias("n"))
    # Of a key, a row too many and one too few are one update.
    of_key = surplus.groupBy("id").agg(F.greatest(F.sum(F.greatest("n", F.lit(0))), F.sum(F.greatest(-F.col("n"), F.lit(0)))).alias("n"))
    return int(of_key.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])


def back_up(spark: SparkSession, tables: Mapping[tuple[str, str], DataFrame], out: str, include: str = "*",
            exclude_schemas: Sequence[str] = ("dbo",)) -> DataFrame:
    """Write a snapshot of every chosen table below ``out`` and compare it with the table.

    ``tables`` maps (schema, name) to rows. Chosen are tables whose name matches
    the glob ``include``, in any letter case, and whose schema isn't excluded.
    Returns ``(schema_name, table_name, rows, restored_rows, changes)``;
    ``changes`` is 0 when a sync from the backup would change nothing. A table
    that can't be written or read back has NULLs there, and the others still
    run. The backup is published as a whole, with the failures listed beside it.
    """
    excluded = {s.lower() for s in exclude_schemas}
    run, status, failures = Run(spark, out), [], []
    for (schema, name), rows in tables.items():
        if schema.lower() in excluded or not fnmatch.fnmatchcase(name.lower(), include.lower()):
            continue
        written = restored = changes = None
        try:
            written = run.write(json_ready(rows), f"{schema}.{name}", "json")
            back = read_snapshot(spark, run.path(f"{schema}.{name}"), rows.schema)
            restored, changes = back.count(), count_changes(rows, back)
        except Exception as error:
            failures.append((schema, name, str(error).strip().split("\n")[0]))
        status.append((schema, name, written, restored, changes))
    run.write(spark.createDataFrame(failures, "schema_name string, table_name string, error string"), "failures")
    run.publish()
    return spark.createDataFrame(
        status, "schema_name string, table_name string, rows bigint, restored_rows bigint, changes bigint")
