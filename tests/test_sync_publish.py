"""The combined sync publishes only a clean final state; snapshot files in the
single-array form read back as records."""

import json
import os

from pyspark.sql import functions as F
from fleetbook.plans import sync
from fleetbook.sources.arrays import read_arrays
from fleetbook.tables import CAR_CHILDREN, CARS, DRIVERS


def records(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, record string")


def snapshot_rows(drivers, cars):
    rows = [("[Vehicles].[Drivers].json", i + 1, json.dumps(d)) for i, d in enumerate(drivers)]
    rows += [("[Vehicles].[Cars].json", i + 1, json.dumps(c)) for i, c in enumerate(cars)]
    return rows


CAR = {"driver_id": 1, "make": "Varda", "model": "Orro", "year": 2001, "starting_miles": 1.5}


def empty_children(spark):
    return {t: spark.createDataFrame([], f"{i} bigint, car_id bigint")
            for t, i in CAR_CHILDREN.items()}


def test_violation_publishes_nothing(spark, tmp_path):
    drivers = spark.createDataFrame([(1, "Ann", None)], DRIVERS.schema)
    cars = spark.createDataFrame([], CARS.schema)
    # the snapshot drops driver 1 while a car still names it
    rec = records(spark, snapshot_rows([{"driver_id": 2, "name": "Bo"}], [dict(CAR, car_id=1)]))
    out = str(tmp_path / "sync")
    got = {(r.table_name, r.action): r["count"] for r in
           sync.sync_vehicle_tables(spark, drivers, cars, rec, empty_children(spark), out).collect()}
    assert got[("all", "PUBLISHED")] == 0 and got[("cars", "ORPHAN")] == 1
    assert not os.path.exists(out)


def test_read_array_snapshot_files(spark, tmp_path):
    folder = tmp_path / "snap"
    folder.mkdir()
    objs = [dict(CAR, car_id=1), dict(CAR, car_id=2, notes="x")]
    (folder / "[Vehicles].[Cars].json").write_text(json.dumps(objs, indent=2))
    (folder / "readme.txt").write_text("not a snapshot")
    rec = read_arrays(spark, str(folder))
    rows = sorted(rec.collect(), key=lambda r: r.line_no)
    assert [r.line_no for r in rows] == [1, 2]
    assert rows[0].file_name == "[Vehicles].[Cars].json"
    typed = sync.conform_car_snapshot(rec)
    assert typed.where(F.size("reasons") == 0).count() == 2


def test_delete_blockers_and_orphans(spark):
    import datetime as dt
    import decimal
    car = (1, 1, "Varda", "Orro", 2001, None, decimal.Decimal("1.50"), None,
           dt.datetime(2010, 1, 2), None)
    cars = spark.createDataFrame([car, (2, *car[1:]), (3, *car[1:])], CARS.schema)
    rec = records(spark, snapshot_rows([], [dict(CAR, car_id=1, purchased_date="2010-01-02T00:00:00")]))
    children = empty_children(spark)
    children["fill_ups"] = spark.createDataFrame([(10, 2), (11, 2), (12, 1), (13, None), (14, 9)],
                                                 "fill_up_id bigint, car_id bigint")
    children["oil_changes"] = spark.createDataFrame([(20, 3)], "oil_change_id bigint, car_id bigint")
    got = sorted((r.car_id, r.table_name, r.rows) for r in
                 sync.car_delete_blockers(cars, rec, children).collect())
    assert got == [(2, "fill_ups", 2), (3, "oil_changes", 1)]
    orphaned = sorted((r.table_name, r.row_id, r.car_id) for r in
                      sync.orphan_car_references(cars, children).collect())
    assert orphaned == [("fill_ups", 14, 9)]
