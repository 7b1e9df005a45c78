"""The streaming jobs; see the package docstring for the delivery rules."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbook.functions import money
from fleetbook.plans.costs import cost_ledger
from fleetbook.plans.loans import account_currency, net_amount
from fleetbook.runs import mark, marks
from fleetbook.sources.snapshot import conformed_snapshot
from fleetbook.tables import CARS, SNAPSHOT_FILES, read_table

BATCH = "batch_id"


def table_stream(spark: SparkSession, folder: str, name: str, schema,
                 files_per_batch: int | None = None, table_dirs: bool = False) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``: ``name.parquet``,
    a file or a directory of part files, or with ``table_dirs`` the directory
    ``name``. New part files may keep arriving in a directory."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if table_dirs:
        return reader.parquet(f"{folder.rstrip('/')}/{name}")
    # A stream takes a single file only from a pattern; this one matches nothing else.
    return reader.parquet(f"{folder.rstrip('/')}/{{{name}.parquet}}")


def _batch_writer(out: str, outputs):
    """foreachBatch function that writes each named output of a batch below
    ``out/<name>/batch_id=<id>`` and then marks the attempt as complete.

    A batch that was stopped is written again from the start as another
    attempt; one that is marked holds the same rows and is kept."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if any(name.split("-")[0] == str(batch_id) for name in marks(spark, f"{out}/complete")):
            return
        attempt = f"a{uuid.uuid4().hex}"
        if len(outputs) > 1:
            batch.persist()  # worked out once for all outputs
        for name, select in outputs:
            select(batch).write.parquet(f"{out}/{name}/{BATCH}={batch_id}/attempt={attempt}")
        mark(spark, f"{out}/complete", f"{batch_id}-{attempt}")
        batch.unpersist()
    return write


def read_batches(spark: SparkSession, out: str, name: str) -> DataFrame:
    """An output of all complete batches, with their ``batch_id``."""
    attempts = [mark.split("-")[1] for mark in marks(spark, f"{out}/complete")]
    return spark.read.parquet(f"{out}/{name}").where(F.col("attempt").isin(attempts)).drop("attempt")


def run_until_caught_up(stream: DataFrame, out: str, outputs, mode: str = "append"):
    """Process everything available now, then stop (restartable); progress is in ``out/checkpoint``."""
    query = (stream.writeStream.outputMode(mode).option("checkpointLocation", f"{out}/checkpoint")
             .foreachBatch(_batch_writer(out, outputs)).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The current table of a per-batch change log: each key's latest row."""
    value_cols = [c for c in log.columns if c not in (*keys, BATCH)]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*value_cols), F.col(BATCH)).alias("_fb_v"))
    return latest.select(*keys, "_fb_v.*")


# ---------------------------------------------------------------- fill-up ingest

def ingest_fill_ups(fill_ups: DataFrame, cars: DataFrame) -> DataFrame:
    """Checked and costed fill-ups of a (streaming) fill-up frame against
    static cars; each row carries ``reason`` (NULL when accepted). A fill-up id
    delivered twice is kept once. There is no watermark: late rows are never
    dropped, so the id state is kept for good (a RocksDB state store holds
    it at scale)."""
    once = fill_ups.dropDuplicates(["fill_up_id"])
    known = cars.select("car_id").withColumn("_fb_known", F.lit(True))
    j = once.join(known, "car_id", "left")
    reason = (F.when(F.col("_fb_known").isNull(), F.lit("unknown_car"))
              .when(F.col("gallons") < 0, F.lit("negative_gallons"))
              .when(F.col("cost_per_gallon") <= 0, F.lit("bad_price")))
    return j.select("fill_up_id", "car_id", "date", "station", "gallons", "cost_per_gallon",
                    "tank_miles",
                    money.fuel_cost("cost_per_gallon", "gallons").alias("extended_cost"),
                    money.fuel_economy("tank_miles", "gallons").alias("miles_per_gallon"),
                    reason.alias("reason"))


ACCEPTED_COLUMNS = ["fill_up_id", "car_id", "date", "station", "extended_cost",
                    "miles_per_gallon"]


def stream_fill_up_ingest(spark: SparkSession, source: str, cars: DataFrame, out: str,
                          files_per_batch: int | None = None,
                          table_dirs: bool = False) -> DataFrame:
    """Append accepted fill-ups to ``out/accepted`` and rejected ones with
    their reason to ``out/quarantine``; progress in ``out/checkpoint``."""
    stream = table_stream(spark, source, "fill_ups",
                          _schema_of(spark, source, "fill_ups", table_dirs),
                          files_per_batch, table_dirs)
    checked = ingest_fill_ups(stream, cars)
    run_until_caught_up(checked, out, [
        ("accepted", lambda b: b.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)),
        ("quarantine", lambda b: b.where(F.col("reason").isNotNull())),
    ])
    return read_batches(spark, out, "accepted").select(*ACCEPTED_COLUMNS)


def _schema_of(spark: SparkSession, folder: str, name: str, table_dirs: bool = False):
    if table_dirs:
        return spark.read.parquet(f"{folder.rstrip('/')}/{name}").schema
    return read_table(spark, folder, name).schema


# ---------------------------------------------------------------- loan balances

def loan_balance_state(transactions: DataFrame) -> DataFrame:
    """Per (customer, normalised currency): balance, count and the id of the
    latest transaction (NULL times earliest, ties to the higher id)."""
    once = transactions.dropDuplicates(["transaction_id"])
    latest = F.max(F.struct(F.col("date_time").isNotNull().alias("has_time"),
                            F.col("date_time").alias("at"), F.col("transaction_id").alias("id")))
    return once.groupBy("customer_id", account_currency().alias("currency")).agg(
        F.sum(net_amount()).cast("decimal(38,8)").alias("balance"),
        F.count(F.lit(1)).alias("transactions"), latest.alias("_fb_latest"))


def stream_loan_balances(spark: SparkSession, source: str, out: str,
                         files_per_batch: int | None = None,
                         table_dirs: bool = False) -> DataFrame:
    stream = table_stream(spark, source, "loan_transactions",
                          _schema_of(spark, source, "loan_transactions", table_dirs),
                          files_per_batch, table_dirs)
    state = loan_balance_state(stream).select(
        "customer_id", "currency", "balance", "transactions",
        F.col("_fb_latest.id").alias("last_transaction_id"))
    run_until_caught_up(state, out, [("changes", lambda b: b)],
                        mode="update")
    return latest_per_key(read_batches(spark, out, "changes"), ["customer_id", "currency"])


# ---------------------------------------------------------------- monthly car costs

COST_TABLES = ("car_payments", "oil_changes", "fill_ups", "other_services", "tires")


def monthly_cost_state(ledger: DataFrame) -> DataFrame:
    once = ledger.dropDuplicates(["row_source", "row_id"])
    return once.groupBy("car_id", F.year("date").alias("year"), F.month("date").alias("month")) \
        .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("entries"))


def stream_monthly_car_costs(spark: SparkSession, source: str, out: str,
                             files_per_batch: int | None = None,
                             table_dirs: bool = False) -> DataFrame:
    streams = {t: table_stream(spark, source, t, _schema_of(spark, source, t, table_dirs),
                               files_per_batch, table_dirs)
               for t in COST_TABLES}
    ledger = cost_ledger(*[streams[t] for t in COST_TABLES])
    run_until_caught_up(monthly_cost_state(ledger), out,
                        [("changes", lambda b: b)], mode="update")
    return latest_per_key(read_batches(spark, out, "changes"), ["car_id", "year", "month"])


# ---------------------------------------------------------------- snapshot validation

def validate_car_objects(records: DataFrame) -> DataFrame:
    """Typed and checked car objects of a (streaming) record frame; needs no
    other record, so it is stateless apart from dropping a repeated line."""
    cars_file = records.where(F.col("file_name") == SNAPSHOT_FILES["cars"]) \
        .dropDuplicates(["file_name", "line_no"])
    typed = conformed_snapshot(cars_file, CARS)
    return typed.withColumn("valid", F.size("reasons") == 0)


def stream_snapshot_validation(spark: SparkSession, source: str, out: str,
                               files_per_batch: int | None = None,
                               table_dirs: bool = False) -> DataFrame:
    stream = table_stream(spark, source, "snapshot_records",
                          _schema_of(spark, source, "snapshot_records", table_dirs),
                          files_per_batch, table_dirs)
    checked = validate_car_objects(stream)
    run_until_caught_up(checked, out, [
        ("staging", lambda b: b.where("valid").drop("valid", "reasons")),
        ("quarantine", lambda b: b.where(~F.col("valid"))),
        ("results", lambda b: b.select("line_no", "car_id", "valid", "reasons")),
    ])
    return read_batches(spark, out, "results").select("line_no", "car_id", "valid", "reasons")

