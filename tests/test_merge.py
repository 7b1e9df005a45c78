"""Merge classification, snapshot typing and the sync laws."""

import json

from fleetbook.operators import merge
from fleetbook.plans import sync
from fleetbook.sources import snapshot
from fleetbook.tables import CARS, DRIVERS

CARS_SCHEMA = CARS.schema.simpleString()[len("struct<"):-1].replace(":", " ")


def feed_actions(feed):
    return {(r.action, r.id) for r in feed.collect()}


def test_merge_table_exact_and_sql(spark):
    target = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, "a"), (5, "a"), (6, "a"),
                                    (None, "a")], "id bigint, v string")
    source = spark.createDataFrame([(1, "a"), (2, "b"), (3, "b"), (4, None), (5, "A"), (7, "a")],
                                   "id bigint, v string")
    null_key_source = spark.createDataFrame([(None, "a")], "id bigint, v string")
    for mode, updates in (("exact", {2, 3, 4, 5}), ("sql", {2})):
        c = merge.classify(target, source, ["id"], ["id", "v"], compare=mode)
        feed = merge.change_feed(c, "id")
        got = feed_actions(feed)
        assert {i for a, i in got if a == "UPDATE"} == updates
        assert ("DELETE", 6) in got and ("INSERT", 7) in got
        assert ("DELETE", None) in got
    # A NULL key never matches: the row is deleted and inserted again.
    c = merge.classify(target.where("id IS NULL"), null_key_source.where("id IS NOT NULL")
                       .unionByName(null_key_source), ["id"], ["id", "v"])
    got = [r.action for r in merge.change_feed(c, "id").collect()]
    assert sorted(got) == ["DELETE", "INSERT"]


def test_flags_limit_actions(spark):
    target = spark.createDataFrame([(1, "a"), (2, "a")], "id bigint, v string")
    source = spark.createDataFrame([(1, "b"), (3, "c")], "id bigint, v string")
    only_updates = merge.classify(target, source, ["id"], ["id", "v"], add_missing=False,
                                  cleanup=False)
    assert sorted(tuple(r) for r in merge.merged_rows(only_updates).collect()) == \
        [(1, "b"), (2, "a")]


def test_merge_needs_a_key(spark):
    import pytest
    df = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(ValueError):
        merge.classify(df, df, [], ["id"])


def records(spark, file_name, objects):
    rows = [(file_name, i + 1, o if isinstance(o, str) else json.dumps(o))
            for i, o in enumerate(objects)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, record string")


CAR = {"car_id": 1, "driver_id": 1, "make": "Varda", "model": "Orro", "year": 2001,
       "starting_miles": 10.5, "purchased_date": "2010-01-02T03:04:05"}


def test_conform_reasons(spark):
    # Made-up snapshot objects, each breaking the cars schema in one way.
    objs = [CAR,
            dict(CAR, car_id=2, year="2009"),                    # number as text: fine
            dict(CAR, car_id=3, year="n/a"),                     # bad value
            {k: v for k, v in dict(CAR, car_id=4).items() if k != "make"} | {"Make": "X"},
            dict(CAR, car_id=5, sub_model="X" * 101),
            dict(CAR, car_id=6, starting_miles=12345678901.5),
            dict(CAR, car_id=7, colour="teal"),                  # unknown property ignored
            dict(CAR, car_id=None),
            dict(CAR, car_id=9, purchased_date="02/01/2010")]
    rows = {r.line_no: r for r in sync.conform_car_snapshot(
        records(spark, "[Vehicles].[Cars].json", objs)).collect()}
    assert rows[1].reasons == [] and rows[2].year == 2009 and rows[2].reasons == []
    assert rows[3].reasons == ["type:year"] and rows[3].year is None
    assert rows[4].reasons == ["null:make"]
    assert rows[5].reasons == ["length:sub_model"]
    assert rows[6].reasons == ["precision:starting_miles"]
    assert rows[7].reasons == [] and rows[8].car_id is None and rows[8].reasons == []
    assert rows[9].reasons == ["type:purchased_date"]


def cars_table(spark, rows):
    return spark.createDataFrame(rows, CARS.schema)


def car_row(car_id, **kw):
    base = dict(CAR, car_id=car_id, sub_model=None, notes=None, sold_date=None)
    base.update(kw)
    import datetime as dt
    import decimal
    return (base["car_id"], base["driver_id"], base["make"], base["model"], base["year"],
            base["sub_model"], decimal.Decimal(str(base["starting_miles"])).quantize(
                decimal.Decimal("0.01")), base["notes"],
            dt.datetime.fromisoformat(base["purchased_date"]) if base["purchased_date"] else None,
            base["sold_date"])


def test_sync_laws(spark):
    target = cars_table(spark, [car_row(1), car_row(2, make="Ulmo"), car_row(3), car_row(4),
                                car_row(5, notes="old")])
    objs = [dict(CAR, car_id=1),                          # unchanged
            dict(CAR, car_id=2, make="ULMO"),             # case-only edit
            dict(CAR, car_id=4, year="n/a"),              # bad: car 4 kept as is
            dict(CAR, car_id=5, notes="new"), dict(CAR, car_id=5, notes="other"),  # conflict
            dict(CAR, car_id=8), dict(CAR, car_id=8),     # identical repeat: one insert
            dict(CAR, car_id=None, model="Nuevo"), dict(CAR, car_id=None, model="Nuevo"),
            dict(CAR, car_id=None, model="Lys")]
    rec = records(spark, "[Vehicles].[Cars].json", objs)
    feed = {(r.action, r.car_id) for r in sync.cars_change_feed(target, rec).collect()}
    assert feed == {("UPDATE", 2), ("DELETE", 3), ("INSERT", 8), ("INSERT", 9), ("INSERT", 10)}
    synced = sync.sync_cars(target, rec)
    ids = sorted(r.car_id for r in synced.collect())
    assert ids == [1, 2, 4, 5, 8, 9, 10]
    # syncing the result again changes nothing
    assert sync.cars_change_feed(synced, rec).count() == 0
    # sql comparison ignores the case-only edit
    sql_feed = {(r.action, r.car_id) for r in
                sync.cars_change_feed(target, rec, compare="sql").collect()}
    assert ("UPDATE", 2) not in sql_feed
    # inserting twice equals inserting once
    once = sync.insert_missing_cars(target, rec)
    twice = sync.insert_missing_cars(once, rec)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(r.car_id for r in once.collect()) == [1, 2, 3, 4, 5, 8, 9, 10]
    # updates only touch existing cars
    upd = sync.update_changed_cars(target, rec)
    assert sorted(r.car_id for r in upd.collect()) == [1, 2, 3, 4, 5]
    # deletes keep every id that some object carries, valid or not
    kept = sync.delete_absent_cars(target, rec)
    assert sorted(r.car_id for r in kept.collect()) == [1, 2, 4, 5]
    ids = {r.line_no: r.car_id for r in sync.assign_car_ids(target, rec).collect()}
    assert ids == {8: 9, 10: 10}


def test_drivers_guid_case_is_no_change(spark):
    target = spark.createDataFrame([(1, "Ann", "ab-cd"), (2, "Bo", None), (3, "Cy", None)],
                                   DRIVERS.schema)
    # Made-up drivers snapshot: a GUID in other case, a rename, a bad id, a new driver.
    objs = [{"driver_id": 1, "name": "Ann", "user_id": "AB-CD"},
            {"driver_id": 2, "name": "Bob"},
            {"driver_id": "x", "name": "Zed"},
            {"driver_id": 4, "name": "Di", "user_id": "ef-01"}]
    rec = records(spark, "[Vehicles].[Drivers].json", objs)
    feed = {r.driver_id: r for r in sync.drivers_change_feed(target, rec).collect()}
    assert set(feed) == {2, 3, 4}
    assert feed[4].inserted.user_id == "EF-01"
    synced = sync.sync_drivers(target, rec)
    assert sync.drivers_change_feed(synced, rec).count() == 0


def test_natural_key_merge_keeps_ids(spark):
    target = cars_table(spark, [car_row(1, make="Varda", model="Orro"),
                                car_row(2, make="Ulmo", model="Gala"),
                                car_row(3, make="Élan", model="Route")])
    objs = [dict(CAR, car_id=77, make="varda ", model="ORRO", notes="n"),   # match, keep id 1
            dict(CAR, car_id=2, make="Kestrane", model="Haul"),              # new key, id in use
            dict(CAR, car_id=None, make="Moravik", model="Lys")]
    rec = records(spark, "[Vehicles].[Cars].json", objs)
    out = {r.car_id: r for r in sync.merge_cars_on_natural_key(target, rec).collect()}
    assert out[1].notes == "n" and out[1].make == "varda "
    assert 2 not in out and 3 not in out
    assert {r.make for r in out.values()} == {"varda ", "Kestrane", "Moravik"}
    assert sorted(out) == [1, 78, 79]


def test_overlay_replaces_mentioned_drivers(spark):
    target = spark.createDataFrame([(1, "Ann", None), (2, "Bo", None)], DRIVERS.schema)
    rec = records(spark, "[Vehicles].[Drivers].json",
                  [{"driver_id": 1, "name": "A1"}, {"driver_id": 1, "name": "A1"},
                   {"driver_id": 3, "name": "Cy"}])
    got = sorted((r.driver_id, r.name, r.source) for r in
                 sync.overlay_driver_snapshot(target, rec).collect())
    assert got == [(1, "A1", "snapshot"), (1, "A1", "snapshot"), (2, "Bo", "table"),
                   (3, "Cy", "snapshot")]


def test_route_files(spark):
    from fleetbook.sources.snapshot import route_files
    rec = spark.createDataFrame([("[Vehicles].[Cars].json", 1, "{}"), ("[Vehicles].[Cars].json", 2, "{}"),
                                 ("[Vehicles].[Cars].json.bak", 1, "{}"), ("notes.txt", 1, "x")],
                                "file_name string, line_no bigint, record string")
    got = {r.file_name: (r.routed, r.schema_name, r.table_name, r.records)
           for r in route_files(rec).collect()}
    assert got["[Vehicles].[Cars].json"] == (True, "Vehicles", "Cars", 2)
    assert got["[Vehicles].[Cars].json.bak"] == (False, None, None, 1)
    assert got["notes.txt"][0] is False


def test_conform_odd_values(spark):
    # Made-up snapshot objects with unusual but legal or illegal values.
    objs = [dict(CAR, car_id="11"),                                   # id as text
            dict(CAR, car_id=12, driver_id=7.0),                       # whole number as float
            dict(CAR, car_id=13, driver_id=7.5),                       # not a whole number
            dict(CAR, car_id=14, year=3000000000),                     # out of int range
            dict(CAR, car_id=15, make=None),                           # JSON null
            dict(CAR, car_id=16, starting_miles="1e3"),                # exponent as text
            dict(CAR, car_id=17, purchased_date="2010-01-02T03:04:05.25"),
            dict(CAR, car_id=18, sold_date="2010-01-02")]              # no time part
    rows = {r.line_no: r for r in sync.conform_car_snapshot(
        records(spark, "[Vehicles].[Cars].json", objs)).collect()}
    assert rows[1].car_id == 11 and rows[1].reasons == []
    assert rows[2].driver_id == 7 and rows[2].reasons == []
    assert rows[3].reasons == ["type:driver_id"] and rows[3].driver_id is None
    assert rows[4].reasons == ["type:year"]
    assert rows[5].reasons == ["null:make"]
    assert float(rows[6].starting_miles) == 1000.0 and rows[6].reasons == []
    assert rows[7].purchased_date.microsecond == 250000 and rows[7].reasons == []
    assert rows[8].reasons == ["type:sold_date"]


def test_natural_key_conflict_spelled_in_two_cases(spark):
    # Two cars share a key; the snapshot claims it twice, in different case.
    target = cars_table(spark, [car_row(1, model="Cité"), car_row(2, model="Cité", notes="x")])
    objs = [dict(CAR, car_id=1, model="CITÉ"), dict(CAR, car_id=2, model="Cité", notes="y")]
    rec = records(spark, "[Vehicles].[Cars].json", objs)
    out = sync.merge_cars_on_natural_key(target, rec)
    assert sorted(r.car_id for r in out.collect()) == [1, 2]
    assert sorted(tuple(r) for r in out.collect()) == sorted(tuple(r) for r in target.collect())


def test_object_without_id_stands_for_an_unnamed_car(spark):
    """A car that the snapshot names by id isn't also one that comes without an id."""
    cars = cars_table(spark, [car_row(i) for i in (3, 5, 6)])
    rec = records(spark, "[Vehicles].[Cars].json", [dict(CAR, car_id=3), {k: v for k, v in CAR.items() if k != "car_id"}])
    once = sync.sync_cars(cars, rec)
    assert sorted(r.car_id for r in once.collect()) == [3, 5]      # 5 stands for it, 6 is gone
    assert sync.cars_change_feed(once, rec).collect() == []
    only = cars.where("car_id = 3")
    once = sync.sync_cars(only, rec)
    assert sorted(r.car_id for r in once.collect()) == [3, 4]
    assert sync.cars_change_feed(once, rec).collect() == []


def test_rejected_driver_object_claims_its_id(spark):
    drivers = spark.createDataFrame([(1, "Ann", None), (2, "Bo", None)], "driver_id long, name string, user_id string")
    rec = records(spark, "[Vehicles].[Drivers].json",
                  [dict(driver_id=1, name="Anna"), dict(driver_id=1), dict(driver_id=2, name="Bob")])
    assert sorted((r.driver_id, r.name) for r in sync.sync_drivers(drivers, rec).collect()) == [(1, "Ann"), (2, "Bob")]


def test_route_pattern_with_unnamed_groups(spark):
    files = spark.createDataFrame([("old-a.b.json",)], "file_name string")
    got = snapshot.route_files(files, pattern=r"(old|new)-(?<schema>\w+)\.(?<table>\w+)\.json").first()
    assert (got.schema_name, got.table_name) == ("a", "b")
