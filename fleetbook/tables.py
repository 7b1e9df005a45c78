"""Table schemas of the bookkeeping database and a reader for a folder of them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DataType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampNTZType)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class TableSpec:
    """What the jobs need to know about a table.

    ``required`` are the NOT NULL columns, ``max_length`` the string length
    limits, ``key`` the primary key and ``foreign_keys`` maps a column to the
    parent ``(table, column)``.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def type_of(self, column: str) -> DataType:
        return self.schema[column].dataType


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CARS = TableSpec(
    name="cars",
    schema=_schema(("car_id", LongType()), ("driver_id", LongType()),
                   ("make", StringType()), ("model", StringType()),
                   ("year", IntegerType()), ("sub_model", StringType()),
                   ("starting_miles", DecimalType(12, 2)), ("notes", StringType()),
                   ("purchased_date", TimestampNTZType()),
                   ("sold_date", TimestampNTZType())),
    key=("car_id",),
    required=("driver_id", "make", "model", "year", "starting_miles"),
    max_length={"make": 100, "model": 100, "sub_model": 100},
    foreign_keys={"driver_id": ("drivers", "driver_id")},
)

DRIVERS = TableSpec(
    name="drivers",
    schema=_schema(("driver_id", LongType()), ("name", StringType()),
                   ("user_id", StringType())),
    key=("driver_id",),
    required=("name",),
    max_length={"name": 256},
)

TERMS = TableSpec(
    name="terms",
    schema=_schema(("term_id", LongType()), ("name", StringType()),
                   ("details", StringType()), ("rules", StringType())),
    key=("term_id",),
    required=("name",),
    max_length={"name": 50},
)

# Tables whose car_id column refers to cars, with the name of their id column.
CAR_CHILDREN: dict[str, str] = {
    "fill_ups": "fill_up_id",
    "oil_changes": "oil_change_id",
    "other_services": "other_service_id",
    "tires": "tire_id",
    "car_payments": "payment_id",
    "maintenance_schedules": "maintenance_schedule_id",
    "time_logs": "time_log_id",
}

BUSINESS_TABLES = ("drivers", "cars", "stations", "fill_ups", "oil_changes",
                   "other_services", "tires", "car_payments",
                   "maintenance_schedules", "time_logs", "loan_transactions")

# Database schema of every table that is backed up.
TABLE_SCHEMAS = {
    "drivers": "Vehicles", "cars": "Vehicles", "stations": "Vehicles", "fill_ups": "Vehicles",
    "oil_changes": "Vehicles", "other_services": "Vehicles", "tires": "Vehicles",
    "car_payments": "Vehicles", "maintenance_schedules": "Vehicles",
    "time_logs": "Hours", "reported_time_logs": "Hours",
    "projects": "Accounting", "invoices": "Accounting", "line_items": "Accounting",
    "loan_transactions": "Loans",
}

# Snapshot file of each synced table, as the exporter names it.
SNAPSHOT_FILES = {
    "cars": "[Vehicles].[Cars].json",
    "drivers": "[Vehicles].[Drivers].json",
    "terms": "[Accounting].[Terms].json",
}
