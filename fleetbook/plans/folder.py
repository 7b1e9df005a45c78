"""Sync tables with a folder of snapshot files, one JSON array per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbook.functions.xmlcheck import well_formed
from fleetbook.operators import merge
from fleetbook.plans import sync
from fleetbook.runs import Run
from fleetbook.sources.arrays import list_files, read_arrays
from fleetbook.sources.export import snapshot_json
from fleetbook.sources.snapshot import DEFAULT_FILTER, DEFAULT_PATTERN, conformed_snapshot, route_files
from fleetbook.tables import SNAPSHOT_FILES, TERMS


def terms_snapshot(records: DataFrame) -> sync.SnapshotSource:
    """Payment terms of a snapshot; rules that are no well-formed XML are a reason to reject them."""
    rows = conformed_snapshot(records, TERMS, key_required=True)
    bad_rules = F.when(F.col("rules").isNotNull() & ~well_formed("rules"), F.lit("xml:rules"))
    reasons = F.array_sort(F.array_compact(F.array_append("reasons", bad_rules)))
    return sync.validated(rows.withColumn("reasons", reasons), TERMS.columns, "term_id", rejected_conflict=True)


def _merge(name: str, table: DataFrame, records: DataFrame, flags: dict) -> tuple[DataFrame, DataFrame]:
    """The new table and the objects held back."""
    if name == "cars":
        src = sync.car_snapshot(records)
        return merge.merged_rows(sync.classify_cars(table, records, src=src, **flags)), src.quarantine
    if name == "drivers":
        src = sync.driver_snapshot(records)
        return merge.merged_rows(sync.classify_drivers(table, records, src=src, **flags)), src.quarantine
    src = terms_snapshot(records)
    return merge.merged_rows(merge.classify(table, src.keyed, ["term_id"], TERMS.columns, protected=src.mentioned,
                                            **flags)), src.quarantine


def sync_folder(spark: SparkSession, snapshots: str, tables: Mapping[str, DataFrame], out: str,
                add_missing: bool = True, cleanup: bool = True, filter_glob: str = DEFAULT_FILTER,
                pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Make every table equal to its file in the folder ``snapshots`` and publish all of them below ``out``.

    ``tables`` has drivers, cars and terms, or some of them. A table without a
    file stays as it is, and an empty array deletes all its rows. Files that the
    name pattern doesn't route to one of the tables are skipped. Without
    ``add_missing`` nothing is inserted, without ``cleanup`` nothing deleted.
    Returns ``(table_name, row_id, record)`` for every row of the new tables;
    ``quarantine`` beside them lists the objects held back, by file, with
    their reasons. A second sync with the same folder changes nothing.
    """
    files = route_files(list_files(spark, snapshots), filter_glob, pattern).where("routed")
    # There is one file per table at most, whatever the size of the files.
    wanted = files.where(F.lower("table_name").isin(*tables)).select("table_name", "file_name").collect()
    file_of = {r.table_name.lower(): r.file_name for r in wanted}
    if len(file_of) < len(wanted):
        raise ValueError(f"several files for one table in {snapshots}: {sorted(r.file_name for r in wanted)}")
    run = Run(spark, out)
    run.write(read_arrays(spark, snapshots, filter_glob), "records")
    records = run.read("records")
    shown, held = [], []
    for name, table in tables.items():
        if name in file_of:
            own = records.where(F.col("file_name") == file_of[name]).withColumn("file_name", F.lit(SNAPSHOT_FILES[name]))
            table, rejected = _merge(name, table, own, {"add_missing": add_missing, "cleanup": cleanup})
            held.append(rejected.select(F.lit(file_of[name]).alias("file_name"), "line_no", "reasons"))
        run.write(table, name)
        key = table.columns[0]
        shown.append(snapshot_json(run.read(name), key).select(
            F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("row_id"), F.col("json").alias("record")))
    if held:
        quarantine = held[0]
        for more in held[1:]:
            quarantine = quarantine.unionByName(more)
        run.write(quarantine, "quarantine")
    run.publish()
    result = shown[0]
    for more in shown[1:]:
        result = result.unionByName(more)
    return result
