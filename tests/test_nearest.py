"""Nearest names against a comparison of all pairs, and the jobs built on periods and bills. All rows are made up."""

import datetime as dt
import decimal
import random

import pytest
from fleetbook.operators import nearest
from fleetbook.plans import fuel


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("long", [40, 6, 3])
def test_nearest_names_equal_all_pairs(spark, monkeypatch, long):
    monkeypatch.setattr(nearest, "LONG", long)
    rnd = random.Random(long)
    words = ["".join(rnd.choices("abé😀", k=rnd.randint(0, 9))) for _ in range(120)]
    texts, names = words[:60] + [None, "aaaa"], words[60:] + [None, "bbbb", "bbbb"]
    got = {r.text: (r.distance, r.name) for r in nearest.nearest_names(
        spark.createDataFrame([(t,) for t in texts], "text string"),
        spark.createDataFrame([(n and n.upper(), n) for n in names], "name string, key string")).collect()}
    want = {}
    for t in set(texts) - {None}:
        near = min((distance(t, n), n.upper().encode(), n.upper()) for n in names if n is not None)
        if near[0] <= 2:
            want[t] = (near[0], near[2])
    assert got == want


def test_station_suggestions(spark):
    stations = spark.createDataFrame([("Café Rosta",), ("Café Rosta",), ("CAFÉ ROSTO",), ("Big Oak",)], "name string")
    fills = spark.createDataFrame([("cafe Rosta  ",), ("Cafe rosta",), ("big oak ",), ("elsewhere",)], "station string")
    got = sorted(tuple(r) for r in fuel.suggest_station_names(fills, stations).collect())
    assert got == [("cafe rosta", 2, "Café Rosta", 1), ("elsewhere", 1, None, None)]


LOGS = ("time_log_id long, date date, start_time string, start_break string, end_break string, end_time string, "
        "invoice_id long, project_id long, reported_time_log_id long")


def logs(spark):
    days = [dt.date(2015, 12, 30), dt.date(2016, 1, 1), dt.date(2016, 1, 9), dt.date(2016, 1, 9)]
    return spark.createDataFrame(
        [(i, d, "08:00:00", None, None, f"09:0{i}:00", 7 if i == 3 else None, 1 + i % 2, None) for i, d in enumerate(days)], LOGS)
