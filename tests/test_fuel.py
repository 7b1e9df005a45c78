"""Fill-up reports: sketch accuracy bounds and the expected economy model."""

import math

from pyspark.sql import functions as F

from fleetbook.functions.text import folded
from fleetbook.plans import fleet, fuel
from fleetbook.tables import read_table


def test_distinct_stations_within_bounds(spark, sf001):
    fu = read_table(spark, sf001, "fill_ups")
    exact = {r.car_id: r.n for r in fu.groupBy("car_id").agg(
        F.count_distinct(folded("station")).alias("n")).collect()}
    got = {r.car_id: r.stations for r in fuel.approx_distinct_stations_per_car(fu).collect()}
    assert set(got) == set(exact)
    for car, n in exact.items():
        if n < 100:
            assert got[car] == n
        else:
            assert abs(got[car] - n) <= 0.05 * n


def test_price_quantiles_within_one_percent_of_rank(spark, sf001):
    fu = read_table(spark, sf001, "fill_ups")
    got = {(r.year, r.month): r for r in fuel.approx_fuel_price_quantiles(fu).collect()}
    prices = {}
    for r in fu.select(F.year("date").alias("y"), F.month("date").alias("m"),
                       "cost_per_gallon").collect():
        prices.setdefault((r.y, r.m), []).append(r.cost_per_gallon)
    for key, values in prices.items():
        values.sort()
        n = len(values)
        row = got[key]
        assert row.fill_ups == n
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, "returned price must occur in the month"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_top_stations_are_ranked(spark, sf001):
    fu, st = read_table(spark, sf001, "fill_ups"), read_table(spark, sf001, "stations")
    top = fuel.top_stations_by_volume(fu, st, k=5).orderBy("rank").collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5]
    assert all(a.gallons >= b.gallons for a, b in zip(top, top[1:]))


def test_expected_economy_on_later_fill_ups(spark, sf001):
    """Fit on fill-ups before 2015 and score the later ones: the shrunk model
    must do at least as well as one fleet-wide median and better than raw
    per-car medians."""
    fu, cars = read_table(spark, sf001, "fill_ups"), read_table(spark, sf001, "cars")
    cut = F.lit("2015-01-01").cast("timestamp_ntz")
    train, test = fu.where(F.col("date") < cut), fu.where(F.col("date") >= cut)

    def error(model):
        held = fleet.flag_low_economy(test, model).where(F.col("expected_mpg").isNotNull())
        return held.agg(F.avg(F.abs(F.col("mpg") - F.col("expected_mpg")))).first()[0], held

    shrunk, held = error(fleet.fit_expected_economy(train, cars))
    raw, _ = error(fleet.fit_expected_economy(train, cars, prior_weight=0.0))
    overall = fleet._economy(train).agg(F.percentile_approx("mpg", 0.5)).first()[0]
    flat = held.agg(F.avg(F.abs(F.col("mpg") - F.lit(overall)))).first()[0]
    assert shrunk <= flat * 1.005
    assert shrunk < raw
    flagged = held.where("flagged").count()
    assert 0 < flagged < held.count()
