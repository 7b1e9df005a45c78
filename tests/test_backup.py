"""Folder syncs and verified backups. All rows are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F
from fleetbook.plans.backup import back_up, count_changes

CAR = {"driver_id": 1, "make": "Varda", "model": "Orro", "year": 2001, "starting_miles": 1.5}


def told(result):
    return sorted((r.table_name, r.row_id, json.loads(r.record)) for r in result.collect())


def test_backup_holds_the_tables(spark, tmp_path):
    odd = spark.sql("SELECT * FROM VALUES (1L, 'a\\n\"}\\\\ é', 1.50BD, timestamp_ntz'2001-02-03 04:05:06.7'),"
                    "(1L, 'a\\n\"}\\\\ é', 1.50BD, timestamp_ntz'2001-02-03 04:05:06.7'), (NULL, '', NULL, NULL),"
                    "(3L, NULL, -0.01BD, timestamp_ntz'1999-12-31 00:00:00') AS t(id, text, amount, at)")
    bad = odd.select((F.col("id") / F.lit(0)).alias("id"))
    tables = {("A", "odd"): odd, ("A", "none"): odd.limit(0), ("B", "bad"): bad, ("dbo", "users"): odd}
    got = {(r.schema_name, r.table_name): r[2:] for r in back_up(spark, tables, str(tmp_path / "out")).collect()}
    assert got == {("A", "odd"): (4, 4, 0), ("A", "none"): (0, 0, 0), ("B", "bad"): (None, None, None)}
    only = back_up(spark, tables, str(tmp_path / "out"), include="*D*", exclude_schemas=["b"]).collect()
    assert {r.table_name for r in only} == {"odd"}


@pytest.mark.parametrize("rows, changes", [
    ([(1, "a"), (2, "b"), (2, "b")], 0), ([(2, "b"), (1, "a")], 1), ([(1, "A"), (2, "b"), (2, "b")], 1),
    ([(1, "a"), (2, "b"), (2, None), (3, "c")], 2), ([], 3)])
def test_changes_are_counted(spark, rows, changes):
    table = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id long, t string")
    assert count_changes(table, spark.createDataFrame(rows, "id long, t string")) == changes
