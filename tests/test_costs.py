"""Cost reports on small made-up ledgers."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from fleetbook.plans import costs

D = decimal.Decimal
LEDGER = ("row_source string, row_id bigint, car_id bigint, date timestamp_ntz, "
          "amount decimal(14,4), total_miles decimal(14,4)")


def ts(y, m=1, d=1):
    return dt.datetime(y, m, d)


def test_breakdown_total_adds_unrounded_sums(spark):
    ledger = spark.createDataFrame([
        ("FillUps", 1, 7, ts(2020), D("1.004"), D("10")),
        ("Tires", 1, 7, ts(2020), D("1.004"), D("11")),
    ], LEDGER)
    row = costs.cost_breakdown(ledger).first()
    assert (row.fill_ups, row.tires, row.total_cost) == (D("1.00"), D("1.00"), D("2.01"))
    assert row.payments == D("0.00")


def test_yearly_summary_gap_year_uses_starting_miles(spark):
    ledger = spark.createDataFrame([
        ("FillUps", 1, 7, ts(2020, 5), D("100"), D("5000")),
        ("FillUps", 2, 7, ts(2022, 5), D("300"), D("12000")),
    ], LEDGER)
    cars = spark.createDataFrame([(7, D("1000"))], "car_id bigint, starting_miles decimal(12,2)")
    rows = {r.year: r for r in costs.yearly_cost_summary(ledger, cars).collect()}
    assert rows[2022].miles_this_year == D("11000")
    assert rows[2022].cost_difference_year == D("300")
    assert rows[2022].cost_per_mile == D("0.025000")
    assert rows[2020].miles_this_year == D("4000")


def test_yearly_summary_zero_odometer_gives_null_ratio(spark):
    ledger = spark.createDataFrame([("FillUps", 1, 7, ts(2020), D("5"), D("0"))], LEDGER)
    cars = spark.createDataFrame([(7, D("0"))], "car_id bigint, starting_miles decimal(12,2)")
    assert costs.yearly_cost_summary(ledger, cars).first().cost_per_mile is None


def test_business_use_share(spark):
    ledger = spark.createDataFrame([
        ("FillUps", 1, 7, ts(2016, 1, 2), D("150"), D("1000")),
        ("FillUps", 2, 7, ts(2016, 6, 2), D("50"), D("1400")),
        ("FillUps", 3, 8, ts(2016, 6, 2), D("50"), D("1400")),
    ], LEDGER)
    logs = spark.createDataFrame([(7, dt.date(2016, 3, 1), 60.0), (7, dt.date(2016, 4, 1), 40.0),
                                  (7, dt.date(2016, 4, 1), None), (8, dt.date(2016, 4, 1), 5.0)],
                                 "car_id bigint, date date, miles double")
    rows = {r.car_id: r for r in costs.vehicle_business_use(logs, ledger).collect()}
    assert rows[7].percent_business == "25%" and rows[7].expense == 50.0
    # one reading in the year: no distance, so no share
    assert rows[8].percent_business is None and rows[8].expense is None


def test_rollup_has_no_grand_total(spark):
    ledger = spark.createDataFrame([
        ("FillUps", 1, 7, ts(2020, 1), D("1"), None),
        ("FillUps", 2, 7, ts(2020, 2), D("2"), None),
        ("FillUps", 3, 8, ts(2021, 2), D("4"), None),
    ], LEDGER)
    rows = {(r.car_id, r.year, r.month): r.amount for r in costs.cost_rollup(ledger).collect()}
    assert rows[(7, None, None)] == D("3") and rows[(7, 2020, None)] == D("3")
    assert rows[(8, 2021, 2)] == D("4")
    assert all(k[0] is not None for k in rows)
    assert len(rows) == 7


def test_peak_is_highest_not_latest(spark):
    ledger = spark.createDataFrame([
        ("FillUps", 1, 7, ts(2020, 1), D("1"), D("50000")),
        ("FillUps", 2, 7, ts(2020, 2), D("1"), D("5100")),
        ("Payments", 3, 9, ts(2020, 2), D("1"), None),
    ], LEDGER)
    rows = {r.car_id: r.total_miles for r in costs.peak_odometer(ledger).collect()}
    assert rows == {7: D("50000"), 9: None}


def test_ledger_filter_reaches_the_scan(spark, sf001):
    from fleetbook.tables import read_table
    fu = read_table(spark, sf001, "fill_ups").where(F.col("car_id") == 3)
    plan = fu.select("fill_up_id", "gallons")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(car_id), EqualTo(car_id,3)]" in plan
    assert "ReadSchema: struct<fill_up_id:bigint,car_id:bigint,gallons:decimal(14,4)>" in plan
