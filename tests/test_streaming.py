"""Streams split into many batches, with repeated deliveries and a restart,
give the same final result as the batch jobs."""

import datetime as dt
import os
import tempfile
from decimal import Decimal
from pyspark.sql import functions as F

from fleetbook.plans import costs
from fleetbook.plans.sync import conform_car_snapshot
from fleetbook.streaming import jobs as streams
from fleetbook.tables import read_table


def split_copy(spark, folder, name, dest, parts=4, repeat=20):
    """Write the table as several part files and re-deliver some rows."""
    df = read_table(spark, folder, name)
    df.repartition(parts).write.parquet(f"{dest}/{name}")
    df.limit(repeat).write.mode("append").parquet(f"{dest}/{name}")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fill_up_ingest_stream(spark, sf0001):
    src = tempfile.mkdtemp(prefix="stream-src-")
    split_copy(spark, sf0001, "fill_ups", src)
    out = tempfile.mkdtemp(prefix="stream-out-")
    cars = read_table(spark, sf0001, "cars")
    got = streams.stream_fill_up_ingest(spark, src, cars, out, files_per_batch=1,
                                        table_dirs=True)
    fu = read_table(spark, sf0001, "fill_ups")
    known = fu.join(cars.select("car_id"), "car_id", "left_semi")
    good = known.where((F.col("gallons") >= 0) & (F.col("cost_per_gallon") > 0))
    want = good.join(costs.fill_up_costs(fu), "fill_up_id").select(*streams.ACCEPTED_COLUMNS)
    assert same(got, want)
    batches = [d for d in os.listdir(f"{out}/accepted") if d.startswith("batch_id=")]
    assert len(batches) > 1
    # A batch that was stopped halfway is written again, and its first rows aren't read.
    last = max(os.listdir(f"{out}/checkpoint/commits"), key=lambda n: int(n) if n.isdigit() else -1)
    mark = next(n for n in os.listdir(f"{out}/complete") if n.startswith(last + "-"))
    for name in (f"{out}/checkpoint/commits/{last}", f"{out}/checkpoint/commits/.{last}.crc", f"{out}/complete/{mark}"):
        os.remove(name)
    again = streams.stream_fill_up_ingest(spark, src, cars, out, files_per_batch=1, table_dirs=True)
    assert same(again, want)
    # A restart on the same checkpoint adds nothing.
    again = streams.stream_fill_up_ingest(spark, src, cars, out, files_per_batch=1,
                                          table_dirs=True)
    assert again.count() == got.count()


def test_monthly_cost_stream(spark, sf0001):
    src = tempfile.mkdtemp(prefix="stream-src-")
    for t in streams.COST_TABLES:
        split_copy(spark, sf0001, t, src, parts=3, repeat=5)
    out = tempfile.mkdtemp(prefix="stream-out-")
    got = streams.stream_monthly_car_costs(spark, src, out, files_per_batch=1, table_dirs=True)
    def r(n):
        return read_table(spark, sf0001, n)
    ledger = costs.cost_ledger(r("car_payments"), r("oil_changes"), r("fill_ups"),
                               r("other_services"), r("tires"))
    want = ledger.groupBy("car_id", F.year("date").alias("year"), F.month("date").alias("month")) \
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("entries"))
    assert same(got.select("car_id", "year", "month", "amount", "entries"), want)


def test_snapshot_validation_stream(spark, sf0001):
    src = tempfile.mkdtemp(prefix="stream-src-")
    split_copy(spark, sf0001, "snapshot_records", src, parts=3, repeat=10)
    out = tempfile.mkdtemp(prefix="stream-out-")
    got = streams.stream_snapshot_validation(spark, src, out, files_per_batch=1, table_dirs=True)
    conformed = conform_car_snapshot(read_table(spark, sf0001, "snapshot_records"))
    want = conformed.select("line_no", "car_id", (F.size("reasons") == 0).alias("valid"),
                            "reasons")
    assert same(got, want)
    staged = streams.read_batches(spark, out, "staging")
    assert staged.count() == want.where("valid").count()


def as_directory(spark, folder, name, row):
    """Write a row, twice, as ``name.parquet``, a directory of part files, and another table beside it."""
    for _ in range(2):
        spark.sql(f"SELECT {row}").write.mode("append").parquet(f"{folder}/{name}.parquet")
    spark.range(3).write.mode("ignore").parquet(f"{folder}/other.parquet")


FILL_UP = ("1L AS fill_up_id, 7L AS car_id, TIMESTAMP_NTZ'2020-01-02' AS date, 'A' AS station, 10.0 AS gallons, "
           "2.5 AS cost_per_gallon, 300.0 AS tank_miles, 900.0 AS total_miles")


def test_fill_ups_stream_from_a_directory_of_files(spark):
    folder, out = (tempfile.mkdtemp(prefix="stream-") for _ in range(2))
    as_directory(spark, folder, "fill_ups", FILL_UP)
    got = streams.stream_fill_up_ingest(spark, folder, spark.sql("SELECT 7L AS car_id"), out)
    assert [(r.fill_up_id, r.extended_cost, r.miles_per_gallon) for r in got.collect()] == [(1, 25, 30)]


def test_loans_stream_from_a_directory_of_files(spark):
    folder, out = (tempfile.mkdtemp(prefix="stream-") for _ in range(2))
    as_directory(spark, folder, "loan_transactions",
                 "5L AS transaction_id, 3L AS customer_id, 9.5 AS credit, 2.0 AS debit, "
                 "TIMESTAMP_NTZ'2020-01-02' AS date_time, ' eur' AS currency")
    got = streams.stream_loan_balances(spark, folder, out).collect()
    assert [(r.customer_id, r.currency, r.balance, r.transactions, r.last_transaction_id) for r in got] == [
        (3, "EUR", Decimal("7.5"), 1, 5)]


def test_costs_stream_from_directories_of_files(spark):
    folder, out = (tempfile.mkdtemp(prefix="stream-") for _ in range(2))
    of_car = "7L AS car_id, TIMESTAMP_NTZ'2020-01-02' AS date, 10.0 AS miles, 0.0 AS tax_rate"
    for name, row in {
        "fill_ups": FILL_UP,
        "car_payments": f"1L AS payment_id, 'payment' AS kind, 100.0 AS amount, {of_car}",
        "oil_changes": f"1L AS oil_change_id, 10.0 AS change_miles, 20.0 AS oil_cost, 5.0 AS filter_cost, "
                       f"0.0 AS labor_cost, 0.0 AS other_cost, {of_car}",
        "other_services": f"1L AS other_service_id, 30.0 AS cost, 0.0 AS rate, {of_car}",
        "tires": f"1L AS tire_id, 50.0 AS cost, 4 AS quantity, {of_car}",
    }.items():
        as_directory(spark, folder, name, row)
    got = streams.stream_monthly_car_costs(spark, folder, out).collect()
    assert [(r.car_id, r.year, r.month, r.amount, r.entries) for r in got] == [(7, 2020, 1, 380, 5)]


def test_snapshot_objects_stream_from_a_directory_of_files(spark):
    folder, out = (tempfile.mkdtemp(prefix="stream-") for _ in range(2))
    as_directory(spark, folder, "snapshot_records",
                 "'[Vehicles].[Cars].json' AS file_name, 1L AS line_no, '{\"CarID\": 4}' AS record")
    got = streams.stream_snapshot_validation(spark, folder, out).collect()
    assert [(r.line_no, r.valid) for r in got] == [(1, False)]
