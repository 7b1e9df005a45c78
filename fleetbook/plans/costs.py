"""Vehicle cost derivations and the reports over the combined cost ledger.

The ledger is a bag union of six cost sources, each row tagged with its
source name. Every report aggregates it before any join, so joins see one
row per car (or car-year) instead of one per cost row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbook.functions import money
from fleetbook.operators.relational import partial_rollup, previous_period

LEDGER_SOURCES = ("Payments", "InsurancePayments", "OilChanges", "FillUps",
                  "OtherServices", "Tires")
LEDGER_COLUMNS = {"Payments": "payments", "InsurancePayments": "insurance_payments",
                  "OilChanges": "oil_changes", "FillUps": "fill_ups",
                  "OtherServices": "other_services", "Tires": "tires"}
BUSINESS_USE_AFTER = _dt.datetime(2015, 3, 16, 0, 0, 0)


# ---------------------------------------------------------------- derived columns

def fill_up_costs(fill_ups: DataFrame) -> DataFrame:
    return fill_ups.select(
        "fill_up_id",
        money.fuel_cost("cost_per_gallon", "gallons").alias("extended_cost"),
        money.fuel_economy("tank_miles", "gallons").alias("miles_per_gallon"))


def oil_change_costs(oil_changes: DataFrame) -> DataFrame:
    return oil_changes.select(
        "oil_change_id",
        money.taxed_parts_cost("oil_cost", "filter_cost", "labor_cost", "other_cost",
                               "tax_rate").alias("extended_cost"))


def other_service_costs(other_services: DataFrame) -> DataFrame:
    return other_services.select(
        "other_service_id", money.service_cost("cost", "rate").alias("extended_cost"))


def tire_costs_and_warranty(tires: DataFrame) -> DataFrame:
    return tires.select(
        "tire_id",
        money.taxed_units_cost("cost", "quantity", "tax_rate").alias("extended_cost"),
        money.add_months_keep_time("date", "warranty_months").alias("expire_date"),
        (F.col("miles") + F.col("warranty_miles")).cast("decimal(15,4)").alias("expire_miles"))


def maintenance_completion_flags(schedules: DataFrame) -> DataFrame:
    return schedules.select("maintenance_schedule_id",
                            money.presence_flag("completed_on").alias("is_complete"))


# ---------------------------------------------------------------- the ledger

def cost_ledger(car_payments: DataFrame, oil_changes: DataFrame, fill_ups: DataFrame,
                other_services: DataFrame, tires: DataFrame) -> DataFrame:
    """One row per cost row of the five tables (payments split by kind)."""
    m = money.MONEY

    def part(df, source, row_id, amount, miles):
        return df.select(source.alias("row_source"), F.col(row_id).alias("row_id"),
                         "car_id", "date", amount.cast(m).alias("amount"),
                         (miles.cast(m) if miles is not None else F.lit(None).cast(m))
                         .alias("total_miles"))

    kind = F.col("kind")
    pay_source = (F.when(kind == "payment", F.lit("Payments"))
                  .when(kind == "insurance", F.lit("InsurancePayments"))
                  .otherwise(kind))
    parts = [
        part(car_payments, pay_source, "payment_id", F.col("amount"), None),
        part(oil_changes, F.lit("OilChanges"), "oil_change_id",
             money.taxed_parts_cost("oil_cost", "filter_cost", "labor_cost", "other_cost",
                                    "tax_rate"), F.col("change_miles")),
        part(fill_ups, F.lit("FillUps"), "fill_up_id",
             money.fuel_cost("cost_per_gallon", "gallons"), F.col("total_miles")),
        part(other_services, F.lit("OtherServices"), "other_service_id",
             money.service_cost("cost", "rate"), F.col("miles")),
        part(tires, F.lit("Tires"), "tire_id",
             money.taxed_units_cost("cost", "quantity", "tax_rate"), F.col("miles")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cost_breakdown(ledger: DataFrame) -> DataFrame:
    """Per car, the sum of each source (0 when none) and the total of the
    unrounded sums, each rounded to cents."""
    pivoted = (ledger.groupBy("car_id")
               .pivot("row_source", list(LEDGER_SOURCES))
               .agg(F.sum("amount")))
    sums = [F.coalesce(F.col(s), F.lit(0)) for s in LEDGER_SOURCES]
    total = sums[0]
    for s in sums[1:]:
        total = total + s
    cents = "decimal(12,2)"
    return pivoted.select(
        "car_id",
        *[F.round(F.coalesce(F.col(s), F.lit(0)), 2).cast(cents).alias(LEDGER_COLUMNS[s])
          for s in LEDGER_SOURCES],
        F.round(total, 2).cast(cents).alias("total_cost"))


def cost_rollup(ledger: DataFrame) -> DataFrame:
    """Month, year and all-time totals per car; rolled-up levels are NULL."""
    dated = ledger.select("car_id", F.year("date").alias("year"),
                          F.month("date").alias("month"), "amount")
    return partial_rollup(dated, "car_id", ["year", "month"],
                          [F.sum("amount").alias("amount")])


def peak_odometer(ledger: DataFrame) -> DataFrame:
    """Highest odometer reading per car (not the latest); NULL with payments only."""
    return ledger.groupBy("car_id").agg(F.max("total_miles").alias("total_miles"))


def yearly_cost_summary(ledger: DataFrame, cars: DataFrame) -> DataFrame:
    """Yearly cost, peak odometer, miles this year and change against the year
    before, and cost per odometer mile."""
    yearly = (ledger.groupBy("car_id", F.year("date").alias("year"))
              .agg(F.sum("amount").alias("yearly_cost"),
                   F.max("total_miles").alias("total_miles")))
    paired = previous_period(yearly, ["car_id"], "year", ["yearly_cost", "total_miles"])
    starts = cars.select("car_id", "starting_miles")
    joined = paired.join(starts, "car_id", "left")
    prior_miles = F.coalesce(F.col("prior_total_miles"), F.col("starting_miles"))
    miles_this_year = (F.col("total_miles") - prior_miles).cast("decimal(15,4)")
    diff = (F.col("yearly_cost") - F.coalesce(F.col("prior_yearly_cost"), F.lit(0))) \
        .cast("decimal(25,4)")
    per_mile = F.when(F.col("total_miles") == 0, F.lit(None)).otherwise(
        F.round(F.col("yearly_cost") / F.col("total_miles"), 6)).cast("decimal(38,6)")
    return joined.select("car_id", "year", "yearly_cost", "total_miles",
                         miles_this_year.alias("miles_this_year"),
                         diff.alias("cost_difference_year"),
                         per_mile.alias("cost_per_mile"))


def maintenance_due(schedules: DataFrame, cars: DataFrame, drivers: DataFrame,
                    ledger: DataFrame) -> DataFrame:
    """Each schedule with the car's odometer (peak reading, else starting miles)
    and the miles left until the work is due (NULL once complete)."""
    peak = peak_odometer(ledger).withColumnRenamed("total_miles", "peak_miles")
    car_cols = cars.select("car_id", "driver_id", "make", "model", "sub_model",
                           "starting_miles")
    drv = drivers.select("driver_id", F.col("name").alias("driver"))
    j = (schedules.join(car_cols, "car_id", "inner")
         .join(drv, "driver_id", "inner")
         .join(peak, "car_id", "left"))
    odometer = F.coalesce(F.col("peak_miles"), F.col("starting_miles").cast("decimal(14,4)")) \
        .cast("decimal(14,4)")
    done = F.col("completed_on").isNotNull()
    return j.select(
        "driver_id", "car_id", "maintenance_schedule_id", "driver", "make", "model",
        "sub_model", odometer.alias("total_miles"),
        F.col("miles").cast("decimal(14,4)").alias("scheduled_miles"),
        F.when(done, F.lit(None)).otherwise(F.col("miles") - odometer)
        .cast("decimal(15,4)").alias("due_in"),
        "work_items", "completed_on", done.alias("is_complete"))


def vehicle_business_use(time_logs: DataFrame, ledger: DataFrame,
                         after: _dt.datetime = BUSINESS_USE_AFTER) -> DataFrame:
    """Business share of each car-year's miles and the cost that share carries.

    ``after`` (exclusive) filters the costs only, not the logged miles.
    """
    logged = (time_logs.where(F.col("miles").isNotNull() & F.col("car_id").isNotNull())
              .groupBy("car_id", F.year("date").alias("year"))
              .agg(F.sum("miles").alias("logged_miles")))
    costs = (ledger.where(F.col("date") > F.lit(after).cast("timestamp_ntz"))
             .groupBy("car_id", F.year("date").alias("year"))
             .agg(F.sum("amount").alias("cost"),
                  (F.max("total_miles") - F.min("total_miles")).cast("decimal(15,4)")
                  .alias("total_miles")))
    j = costs.join(logged, ["car_id", "year"], "inner")
    total = F.col("total_miles").cast("double")
    usable = F.col("total_miles").isNotNull() & (F.col("total_miles") != 0)
    share = F.when(usable, F.col("logged_miles") / total)
    return j.select(
        "car_id", "year", "cost", "logged_miles", "total_miles",
        money.percent_label(share * 100).alias("percent_business"),
        F.when(usable, F.col("cost").cast("double") * F.col("logged_miles") / total)
        .alias("expense"))


def monthly_fleet_costs(ledger: DataFrame) -> DataFrame:
    """Fleet cost per month and source, plus an 'All' row per month."""
    dated = ledger.select(F.year("date").alias("year"), F.month("date").alias("month"),
                          "row_source", "amount", "car_id")
    sets = [["year", "month", "row_source"], ["year", "month"]]
    agg = dated.groupingSets(sets, "year", "month", "row_source").agg(
        F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("entries"),
        F.count_distinct("car_id").alias("cars"),
        F.grouping("row_source").alias("_fb_all"))
    return agg.select("year", "month",
                      F.when(F.col("_fb_all") == 1, F.lit("All"))
                      .otherwise(F.col("row_source")).alias("row_source"),
                      "amount", "entries", "cars")


def driver_cost_totals(drivers: DataFrame, cars: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per driver: cars, total cost and date range of the cars' cost rows."""
    per_car = ledger.groupBy("car_id").agg(F.sum("amount").alias("cost"),
                                           F.min("date").alias("first_cost_date"),
                                           F.max("date").alias("last_cost_date"))
    car_costs = cars.select("car_id", "driver_id").join(per_car, "car_id", "left")
    per_driver = car_costs.groupBy("driver_id").agg(
        F.count("car_id").alias("cars"), F.sum("cost").alias("total_cost"),
        F.min("first_cost_date").alias("first_cost_date"),
        F.max("last_cost_date").alias("last_cost_date"))
    j = drivers.select("driver_id", "name").join(per_driver, "driver_id", "left")
    return j.select("driver_id", "name",
                    F.coalesce(F.col("cars"), F.lit(0)).cast("bigint").alias("cars"),
                    F.coalesce(F.col("total_cost"), F.lit(0)).cast("decimal(24,4)")
                    .alias("total_cost"),
                    "first_cost_date", "last_cost_date")


def tire_warranty_status(tires: DataFrame, ledger: DataFrame, asof: _dt.datetime) -> DataFrame:
    """Warranty state of each tire purchase at ``asof`` and the car's odometer."""
    expiry = tires.select(
        "tire_id", "car_id",
        money.add_months_keep_time("date", "warranty_months").alias("expire_date"),
        (F.col("miles") + F.col("warranty_miles")).cast("decimal(15,4)").alias("expire_miles"))
    odo = peak_odometer(ledger).withColumnRenamed("total_miles", "odometer")
    j = expiry.join(odo, "car_id", "left")
    status = (F.when(F.col("expire_date") <= F.lit(asof).cast("timestamp_ntz"),
                     F.lit("expired_by_date"))
              .when(F.col("odometer").isNotNull() & (F.col("odometer") >= F.col("expire_miles")),
                    F.lit("expired_by_miles"))
              .otherwise(F.lit("active")))
    return j.select("tire_id", "car_id", "expire_date", "expire_miles", "odometer",
                    status.alias("status"))


# ---------------------------------------------------------------- SQL of the results
# DuckDB statements over the raw tables, registered as views under their
# names, that state the same results; tests compare the jobs with them.

FILL_UP_COSTS_SQL = """
SELECT fill_up_id,
       CAST(cost_per_gallon * gallons AS DECIMAL(14,4)) AS extended_cost,
       CASE WHEN gallons = 0 THEN CAST(0 AS DECIMAL(14,4))
            ELSE CAST(tank_miles / gallons AS DECIMAL(14,4)) END AS miles_per_gallon
FROM fill_ups
"""

OIL_CHANGE_COSTS_SQL = """
SELECT oil_change_id,
       CAST((coalesce(oil_cost, 0) + coalesce(filter_cost, 0) + coalesce(labor_cost, 0)
             + coalesce(other_cost, 0)) * (1 + coalesce(tax_rate, 0)) AS DECIMAL(14,4))
         AS extended_cost
FROM oil_changes
"""

OTHER_SERVICE_COSTS_SQL = """
SELECT other_service_id, CAST(cost + cost * rate AS DECIMAL(14,4)) AS extended_cost
FROM other_services
"""

TIRE_COSTS_AND_WARRANTY_SQL = """
SELECT tire_id,
       CAST(cost * quantity * (1 + tax_rate) AS DECIMAL(14,4)) AS extended_cost,
       date + to_months(warranty_months) AS expire_date,
       CAST(miles + warranty_miles AS DECIMAL(15,4)) AS expire_miles
FROM tires
"""

MAINTENANCE_COMPLETION_FLAGS_SQL = """
SELECT maintenance_schedule_id, completed_on IS NOT NULL AS is_complete
FROM maintenance_schedules
"""

COST_LEDGER_SQL = """
SELECT CASE kind WHEN 'payment' THEN 'Payments' WHEN 'insurance' THEN 'InsurancePayments'
            ELSE kind END AS row_source,
       payment_id AS row_id, car_id, date, CAST(amount AS DECIMAL(14,4)) AS amount,
       CAST(NULL AS DECIMAL(14,4)) AS total_miles
FROM car_payments
UNION ALL
SELECT 'OilChanges', oil_change_id, car_id, date,
       CAST((coalesce(oil_cost, 0) + coalesce(filter_cost, 0) + coalesce(labor_cost, 0)
             + coalesce(other_cost, 0)) * (1 + coalesce(tax_rate, 0)) AS DECIMAL(14,4)),
       CAST(change_miles AS DECIMAL(14,4))
FROM oil_changes
UNION ALL
SELECT 'FillUps', fill_up_id, car_id, date, CAST(cost_per_gallon * gallons AS DECIMAL(14,4)),
       CAST(total_miles AS DECIMAL(14,4))
FROM fill_ups
UNION ALL
SELECT 'OtherServices', other_service_id, car_id, date,
       CAST(cost + cost * rate AS DECIMAL(14,4)), CAST(miles AS DECIMAL(14,4))
FROM other_services
UNION ALL
SELECT 'Tires', tire_id, car_id, date, CAST(cost * quantity * (1 + tax_rate) AS DECIMAL(14,4)),
       CAST(miles AS DECIMAL(14,4))
FROM tires
"""

_LEDGER_CTE = "WITH ledger AS (" + COST_LEDGER_SQL + ")\n"

COST_BREAKDOWN_SQL = _LEDGER_CTE + """
SELECT car_id,
  CAST(round(coalesce(sum(amount) FILTER (WHERE row_source = 'Payments'), 0), 2) AS DECIMAL(12,2)) AS payments,
  CAST(round(coalesce(sum(amount) FILTER (WHERE row_source = 'InsurancePayments'), 0), 2) AS DECIMAL(12,2)) AS insurance_payments,
  CAST(round(coalesce(sum(amount) FILTER (WHERE row_source = 'OilChanges'), 0), 2) AS DECIMAL(12,2)) AS oil_changes,
  CAST(round(coalesce(sum(amount) FILTER (WHERE row_source = 'FillUps'), 0), 2) AS DECIMAL(12,2)) AS fill_ups,
  CAST(round(coalesce(sum(amount) FILTER (WHERE row_source = 'OtherServices'), 0), 2) AS DECIMAL(12,2)) AS other_services,
  CAST(round(coalesce(sum(amount) FILTER (WHERE row_source = 'Tires'), 0), 2) AS DECIMAL(12,2)) AS tires,
  CAST(round(sum(amount), 2) AS DECIMAL(12,2)) AS total_cost
FROM ledger GROUP BY car_id
"""

COST_ROLLUP_SQL = _LEDGER_CTE + """
SELECT car_id, year(date) AS year, month(date) AS month, sum(amount) AS amount
FROM ledger GROUP BY car_id, year(date), month(date)
UNION ALL
SELECT car_id, year(date), NULL, sum(amount) FROM ledger GROUP BY car_id, year(date)
UNION ALL
SELECT car_id, NULL, NULL, sum(amount) FROM ledger GROUP BY car_id
"""

PEAK_ODOMETER_SQL = _LEDGER_CTE + """
SELECT car_id, max(total_miles) AS total_miles FROM ledger GROUP BY car_id
"""

YEARLY_COST_SUMMARY_SQL = _LEDGER_CTE + """
, yearly AS (
  SELECT car_id, year(date) AS year, sum(amount) AS yearly_cost, max(total_miles) AS total_miles
  FROM ledger GROUP BY car_id, year(date))
SELECT y.car_id, y.year, y.yearly_cost, y.total_miles,
       CAST(y.total_miles - coalesce(p.total_miles, c.starting_miles) AS DECIMAL(15,4)) AS miles_this_year,
       CAST(y.yearly_cost - coalesce(p.yearly_cost, 0) AS DECIMAL(25,4)) AS cost_difference_year,
       CASE WHEN y.total_miles = 0 THEN NULL
            ELSE CAST(CAST(y.yearly_cost AS DECIMAL(38,10)) / y.total_miles AS DECIMAL(38,6)) END AS cost_per_mile
FROM yearly y
LEFT JOIN yearly p ON p.car_id = y.car_id AND p.year = y.year - 1
LEFT JOIN cars c ON c.car_id = y.car_id
"""

MAINTENANCE_DUE_SQL = _LEDGER_CTE + """
, peak AS (SELECT car_id, max(total_miles) AS peak FROM ledger GROUP BY car_id)
SELECT c.driver_id, s.car_id, s.maintenance_schedule_id, d.name AS driver, c.make, c.model,
       c.sub_model,
       CAST(coalesce(p.peak, c.starting_miles) AS DECIMAL(14,4)) AS total_miles,
       CAST(s.miles AS DECIMAL(14,4)) AS scheduled_miles,
       CASE WHEN s.completed_on IS NOT NULL THEN NULL
            ELSE CAST(s.miles - coalesce(p.peak, c.starting_miles) AS DECIMAL(15,4)) END AS due_in,
       s.work_items, s.completed_on, s.completed_on IS NOT NULL AS is_complete
FROM maintenance_schedules s
JOIN cars c ON c.car_id = s.car_id
JOIN drivers d ON d.driver_id = c.driver_id
LEFT JOIN peak p ON p.car_id = s.car_id
"""

MONTHLY_FLEET_COSTS_SQL = _LEDGER_CTE + """
SELECT year(date) AS year, month(date) AS month, row_source, sum(amount) AS amount,
       count(*) AS entries, count(DISTINCT car_id) AS cars
FROM ledger GROUP BY 1, 2, 3
UNION ALL
SELECT year(date), month(date), 'All', sum(amount), count(*), count(DISTINCT car_id)
FROM ledger GROUP BY 1, 2
"""

DRIVER_COST_TOTALS_SQL = _LEDGER_CTE + """
, per_driver AS (
  SELECT c.driver_id, sum(l.amount) AS total_cost, min(l.date) AS first_cost_date,
         max(l.date) AS last_cost_date
  FROM ledger l JOIN cars c ON c.car_id = l.car_id GROUP BY c.driver_id),
n_cars AS (SELECT driver_id, count(*) AS cars FROM cars GROUP BY driver_id)
SELECT d.driver_id, d.name, coalesce(n.cars, 0) AS cars,
       CAST(coalesce(p.total_cost, 0) AS DECIMAL(24,4)) AS total_cost,
       p.first_cost_date, p.last_cost_date
FROM drivers d LEFT JOIN per_driver p ON p.driver_id = d.driver_id
LEFT JOIN n_cars n ON n.driver_id = d.driver_id
"""

TIRE_WARRANTY_STATUS_SQL = _LEDGER_CTE + """
, peak AS (SELECT car_id, max(total_miles) AS odometer FROM ledger GROUP BY car_id)
SELECT t.tire_id, t.car_id, t.date + to_months(t.warranty_months) AS expire_date,
       CAST(t.miles + t.warranty_miles AS DECIMAL(15,4)) AS expire_miles, p.odometer,
       CASE WHEN t.date + to_months(t.warranty_months) <= TIMESTAMP '2016-12-31 23:59:59'
              THEN 'expired_by_date'
            WHEN p.odometer IS NOT NULL AND p.odometer >= t.miles + t.warranty_miles
              THEN 'expired_by_miles'
            ELSE 'active' END AS status
FROM tires t LEFT JOIN peak p ON p.car_id = t.car_id
"""


def with_computed(table: str, df: DataFrame) -> DataFrame:
    """Recompute a table's derived columns after a load or merge; stored
    values of these columns are never trusted."""
    from fleetbook.plans.hours import hours_column
    derived = {
        "fill_ups": {"extended_cost": money.fuel_cost("cost_per_gallon", "gallons"),
                     "miles_per_gallon": money.fuel_economy("tank_miles", "gallons")},
        "oil_changes": {"extended_cost": money.taxed_parts_cost(
            "oil_cost", "filter_cost", "labor_cost", "other_cost", "tax_rate")},
        "other_services": {"extended_cost": money.service_cost("cost", "rate")},
        "tires": {"expire_date": money.add_months_keep_time("date", "warranty_months"),
                  "expire_miles": (F.col("miles") + F.col("warranty_miles"))
                  .cast("decimal(15,4)"),
                  "extended_cost": money.taxed_units_cost("cost", "quantity", "tax_rate")},
        "maintenance_schedules": {"is_complete": money.presence_flag("completed_on")},
        "time_logs": {"hours": hours_column()},
    }
    return df.withColumns(derived.get(table, {}))

VEHICLE_BUSINESS_USE_SQL = _LEDGER_CTE + """
, logged AS (
  SELECT car_id, year(date) AS year, sum(miles) AS logged_miles FROM time_logs
  WHERE miles IS NOT NULL AND car_id IS NOT NULL GROUP BY 1, 2),
c AS (
  SELECT car_id, year(date) AS year, sum(amount) AS cost,
         CAST(max(total_miles) - min(total_miles) AS DECIMAL(15,4)) AS total_miles
  FROM ledger WHERE date > TIMESTAMP '2015-03-16 00:00:00' GROUP BY 1, 2),
j AS (
  SELECT c.car_id, c.year, c.cost, l.logged_miles, c.total_miles,
         CASE WHEN c.total_miles IS NULL OR c.total_miles = 0 THEN NULL
              ELSE round(l.logged_miles / CAST(c.total_miles AS DOUBLE) * 100, 2) END AS pct
  FROM c JOIN logged l USING (car_id, year))
SELECT car_id, year, cost, logged_miles, total_miles,
       CASE WHEN pct IS NULL THEN NULL
            ELSE regexp_replace(regexp_replace(printf('%.2f', pct), '0+$', ''), '\\.$', '') || '%'
       END AS percent_business,
       CASE WHEN total_miles IS NULL OR total_miles = 0 THEN NULL
            ELSE CAST(cost AS DOUBLE) * logged_miles / CAST(total_miles AS DOUBLE) END AS expense
FROM j
"""
