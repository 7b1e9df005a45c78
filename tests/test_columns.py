"""Derived columns against hand-worked values."""

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from fleetbook.functions import money
from fleetbook.functions.timecalc import sunday_week, week_start, worked_hours

D = decimal.Decimal


def one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first()["x"]


@pytest.mark.parametrize("start,bs,be,end,hours", [
    ("09:00:00", "12:00:00", "12:30:00", "17:30:00", 8.0),
    ("09:00:00", None, None, None, -9.0),
    ("09:00:00", "12:00:00", None, "17:00:00", 20.0),
    ("22:00:00", None, None, "06:00:00", -16.0),
    ("09:00:59", None, None, "09:01:00", 1 / 60),
    ("09:00:59.1234567", None, None, "09:01:00.0000001", 1 / 60),
])
def test_worked_hours(spark, start, bs, be, end, hours):
    got = one(spark, worked_hours("s", "bs", "be", "e"), "s string, bs string, be string, e string",
              (start, bs, be, end))
    assert got == pytest.approx(hours)


@pytest.mark.parametrize("day,week,first,sat_first", [
    (dt.date(2000, 12, 31), 54, dt.date(2000, 12, 31), dt.date(2000, 12, 30)),
    (dt.date(2022, 1, 1), 1, dt.date(2021, 12, 26), dt.date(2021, 12, 25)),
    (dt.date(2024, 1, 2), 1, dt.date(2023, 12, 31), dt.date(2023, 12, 30)),
    (dt.date(2024, 1, 8), 2, dt.date(2024, 1, 7), dt.date(2024, 1, 6)),
    (dt.date(2024, 1, 13), 2, dt.date(2024, 1, 7), dt.date(2024, 1, 6)),
])
def test_sunday_weeks(spark, day, week, first, sat_first):
    row = spark.createDataFrame([(day,)], "d date").select(
        sunday_week("d").alias("w"), week_start("d").alias("f"),
        week_start("d", True).alias("s")).first()
    assert (row.w, row.f, row.s) == (week, first, sat_first)


def test_fuel_economy_zero_gallons(spark):
    schema = "m decimal(14,4), g decimal(14,4)"
    assert one(spark, money.fuel_economy("m", "g"), schema, (D("300"), D("0"))) == D("0.0000")
    assert one(spark, money.fuel_economy("m", "g"), schema, (D("300"), D("7"))) == D("42.8571")


def test_taxed_parts_cost_treats_nulls_as_zero(spark):
    schema = "o decimal(14,4), f decimal(14,4), l decimal(14,4), x decimal(14,4), r decimal(4,4)"
    got = one(spark, money.taxed_parts_cost("o", "f", "l", "x", "r"), schema,
              (D("20"), None, D("10"), None, D("0.1")))
    assert got == D("33.0000")
    assert one(spark, money.taxed_parts_cost("o", "f", "l", "x", "r"), schema,
               (None, None, None, None, None)) == D("0.0000")


def test_money_rounds_half_away_from_zero(spark):
    schema = "p decimal(14,4), g decimal(14,4)"
    assert one(spark, money.fuel_cost("p", "g"), schema, (D("0.0001"), D("0.5"))) == D("0.0001")
    assert one(spark, money.fuel_cost("p", "g"), schema, (D("-0.0001"), D("0.5"))) == D("-0.0001")


def test_month_add_keeps_time_and_clamps(spark):
    got = one(spark, money.add_months_keep_time("t", "n"), "t timestamp_ntz, n int",
              (dt.datetime(2024, 1, 31, 10, 30), 1))
    assert got == dt.datetime(2024, 2, 29, 10, 30)


def test_line_amounts_null_rate(spark):
    ext, tax, total = money.line_amounts("q", "p", "r")
    row = spark.createDataFrame([(2.0, 5.0, None)], "q double, p double, r double").select(
        ext.alias("e"), tax.alias("t"), total.alias("s")).first()
    assert (row.e, row.t, row.s) == (10.0, None, 10.0)


@pytest.mark.parametrize("value,label", [(25.0, "25%"), (12.5, "12.5%"), (100 / 3, "33.33%"),
                                         (0.0, "0%"), (None, None)])
def test_percent_label(spark, value, label):
    assert one(spark, money.percent_label(F.col("v")), "v double", (value,)) == label
