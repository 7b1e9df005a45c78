"""Generic operators on made-up rows."""

import json

from pyspark.sql import functions as F
from fleetbook.operators.integrity import cascade_delete, duplicate_keys, orphans
from fleetbook.operators.merge import insert_new_groups, update_from_join
from fleetbook.operators.numbering import global_row_number
from fleetbook.operators.relational import override_union
from fleetbook.plans.costs import with_computed
from fleetbook.plans.documents import nested_json


def test_global_row_number_on_skewed_keys(spark):
    rows = [(i, 0 if i % 3 else i % 50, i * 37 % 101) for i in range(2000)]
    df = spark.createDataFrame(rows, "id long, k long, v long").repartition(7)
    got = global_row_number(df, [F.col("k"), F.col("v"), F.col("id")], "n")
    ordered = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
    want = {r[0]: i + 1 for i, r in enumerate(ordered)}
    assert {r.id: r.n for r in got.collect()} == want


def test_insert_new_groups_and_update(spark):
    headers = spark.createDataFrame([(5, "a")], "hid long, k string")
    details = spark.createDataFrame([(1, "a", None), (2, "b", None), (3, "b", None),
                                     (4, "c", 5), (6, "d", None)],
                                    "id long, k string, hid long")
    new = insert_new_groups(headers, details, ["k"], "hid", "hid")
    assert sorted(tuple(r) for r in new.collect()) == [(5, "a"), (6, "b"), (7, "d")]
    linked = update_from_join(details, new, ["k"], "hid", "hid", where=F.col("hid").isNull())
    assert {r.id: r.hid for r in linked.collect()} == {1: 5, 2: 6, 3: 6, 4: 5, 6: 7}


def test_cascading_delete_is_undone_where_a_staying_row_blocks_it(spark):
    users = spark.createDataFrame([(1,), (2,), (3,), (4,)], "uid long")
    teams = spark.createDataFrame([(10, 1), (20, 2), (30, 3), (40, None)], "tid long, uid long")
    posts = spark.createDataFrame([(100, 10), (200, 20), (300, 30), (301, 30)], "pid long, tid long")
    # Note 7 stays and needs post 200, which hangs on user 2; note 8 goes with user 3.
    notes = spark.createDataFrame([(7, 200, 4), (8, 300, 3), (9, None, None)], "nid long, pid long, uid long")
    edges = [("teams", "uid", "users", "uid", True), ("posts", "tid", "teams", "tid", True),
             ("notes", "uid", "users", "uid", True), ("notes", "pid", "posts", "pid", False)]
    tables = {"users": users, "teams": teams, "posts": posts, "notes": notes}
    left, blockers = cascade_delete(tables, {"users": F.col("uid") <= 3}, edges)
    assert {name: sorted(r[0] for r in rows.collect()) for name, rows in left.items()} == {
        "users": [2, 4], "teams": [20, 40], "posts": [200], "notes": [7, 9]}
    assert [tuple(r) for r in blockers.collect()] == [("notes", "pid", 200, 1)]
    assert all(left[name].columns == tables[name].columns for name in tables)


def test_an_undone_delete_can_block_another(spark):
    a = spark.createDataFrame([(1,), (2,)], "id long")
    b = spark.createDataFrame([(5, 1)], "id long, a long")
    c = spark.createDataFrame([(9, 5)], "id long, b long")
    edges = [("b", "a", "a", "id", False), ("c", "b", "b", "id", False)]
    left, blockers = cascade_delete({"a": a, "b": b, "c": c}, {"a": F.lit(True), "b": F.lit(True)}, edges)
    assert {name: sorted(r.id for r in rows.collect()) for name, rows in left.items()} == {"a": [1], "b": [5], "c": [9]}
    assert {(r.table_name, r.key) for r in blockers.collect()} == {("c", 5), ("b", 1)}


def test_duplicates_orphans_overrides(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (None, "d"), (2, "e")],
                                 "k long, v string")
    dups = {r.k: r["count"] for r in duplicate_keys(rows, ["k"]).collect()}
    assert dups == {1: 2, None: 2}
    parent = spark.createDataFrame([(2,)], "k long")
    assert sorted(r.v for r in orphans(rows, parent, {"k": "k"}).collect()) == ["a", "b"]
    over = spark.createDataFrame([(1, "z")], "k long, v string")
    got = sorted((r.k or 0, r.v) for r in override_union(rows, over, ["k"]).collect())
    assert got == [(0, "c"), (0, "d"), (1, "z"), (2, "e")]


def test_with_computed_and_nested_json(spark):
    fu = spark.createDataFrame([(1, 1, 2.5, 4.0, 100.0)],
                               "fill_up_id long, car_id long, cost_per_gallon double, "
                               "gallons double, tank_miles double") \
        .select("fill_up_id", "car_id", *[F.col(c).cast("decimal(14,4)") for c in
                                          ("cost_per_gallon", "gallons", "tank_miles")])
    row = with_computed("fill_ups", fu).first()
    assert float(row.extended_cost) == 10.0 and float(row.miles_per_gallon) == 25.0
    cars = spark.createDataFrame([(1, "A"), (2, "B")], "car_id long, make string")
    got = {r.car_id: json.loads(r.json) for r in nested_json(
        cars, "car_id", {"fill_ups": (fu, ["fill_up_id"], ["fill_up_id", "gallons"])}).collect()}
    assert got[2] == {"car_id": 2, "make": "B"}
    assert got[1]["fill_ups"] == [{"fill_up_id": 1, "gallons": 4.0}]
