"""Billing: time that no invoice covers yet, and what customers owe.

Time costs its minutes times the hourly rate. Such products are added up as
whole numbers and divided by 60 once, so sums are exact to the cent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbook.functions.timecalc import minute_of_day
from fleetbook.operators.merge import assign_ids, update_from_join
from fleetbook.runs import Run

# Money in the last unit of an hourly rate.
_RATE_UNITS, _CENTS = 10 ** 4, 10 ** 2


def _minutes() -> Column:
    """Worked minutes of a log, as in its hours: the shift less the break."""
    return (minute_of_day("end_time") - minute_of_day("start_time")) - (
        minute_of_day("end_break") - minute_of_day("start_break"))


def _minute_cost() -> Column:
    """Minutes times the rate, as a whole number of the rate's last unit; NULL without a rate."""
    return (F.col("minutes").cast("decimal(12,0)") * (F.col("hourly_rate") * _RATE_UNITS).cast("decimal(18,0)")).cast(
        "decimal(38,0)")


def _as_money(total: Column) -> Column:
    """A sum of minute costs as money, rounded half away from zero."""
    divisor = 60 * _RATE_UNITS // _CENTS
    cents = F.call_function("div", F.abs(total) * 2 + divisor, F.lit(2 * divisor).cast("decimal(20,0)"))
    return (F.signum(total).cast("decimal(1,0)") * cents.cast("decimal(20,0)") / F.lit(_CENTS).cast("decimal(3,0)")).cast(
        "decimal(18,2)")


def unbilled_time(logs: DataFrame, projects: DataFrame, invoices: DataFrame) -> DataFrame:
    """One new invoice per project that has unbilled logs and default terms, numbered in order of the projects."""
    terms = projects.where(F.col("default_term_id").isNotNull()).select(
        "project_id", "customer_id", F.col("default_term_id").alias("terms_id"), "hourly_rate")
    open_logs = (logs.where(F.col("invoice_id").isNull()).withColumn("minutes", _minutes()).groupBy("project_id").agg(
        F.count(F.lit(1)).alias("logs"), F.sum("minutes").alias("minutes"),
        F.min("date").alias("first_date"), F.max("date").alias("last_date")).join(terms, "project_id"))
    highest = invoices.select("invoice_id").unionByName(logs.select("invoice_id")).agg(
        F.coalesce(F.max("invoice_id"), F.lit(0))).first()[0]
    return assign_ids(open_logs, "invoice_id", [F.col("project_id")], F.lit(highest)).select(
        "invoice_id", "project_id", "customer_id", "terms_id", "logs",
        (F.col("minutes") / F.lit(60.0)).alias("hours"), _as_money(_minute_cost()).alias("cost"), "first_date", "last_date")


def bill_unbilled_time(spark: SparkSession, logs: DataFrame, projects: DataFrame, invoices: DataFrame,
                       out: str) -> DataFrame:
    """Write the new ``invoices``, then all ``time_logs`` with their links, and publish both below ``out``.

    ``unbillable`` lists the logs of projects without default terms, which stay
    unbilled. Readers only ever see invoices and links together, so a rerun
    after a stop bills nothing twice. Returns the new invoices.
    """
    run = Run(spark, out)
    run.write(unbilled_time(logs, projects, invoices), "invoices")
    new = run.read("invoices")
    run.write(update_from_join(logs, new, ["project_id"], "invoice_id", "invoice_id",
                               where=F.col("invoice_id").isNull()), "time_logs")
    run.write(run.read("time_logs").where(F.col("invoice_id").isNull()), "unbillable")
    run.publish()
    return new


def customer_receivables(invoices: DataFrame, lines: DataFrame, logs: DataFrame, projects: DataFrame,
                         as_of: dt.date) -> DataFrame:
    """What each customer owes at ``as_of``: open and overdue invoices with the goods and the time they bill.

    An invoice is open from its date until it is paid, and overdue after its due
    date. Lines and logs are added up per invoice before they are joined.
    """
    day = F.lit(as_of)
    still_open = invoices.where((F.col("invoice_date") <= day) & (
        F.col("paid_date").isNull() | (F.col("paid_date").cast("date") > day))).select(
            "invoice_id", "customer_id", "due_date", F.coalesce(F.col("due_date") < day, F.lit(False)).alias("overdue"))
    amount = F.col("quantity") * F.col("unit_price") * (1 + F.coalesce("tax_rate", F.lit(0).cast("decimal(4,4)")))
    goods = lines.groupBy("invoice_id").agg(F.sum(amount.cast("decimal(38,12)")).alias("goods"))
    time = (logs.withColumn("minutes", _minutes()).groupBy("invoice_id", "project_id").agg(F.sum("minutes").alias("minutes"))
            .join(projects.select("project_id", "hourly_rate"), "project_id")
            .groupBy("invoice_id").agg(F.sum(_minute_cost()).alias("time")))
    of_invoice = still_open.join(goods, "invoice_id", "left").join(time, "invoice_id", "left")

    def total(column: str, overdue: bool) -> Column:
        wanted = F.when(F.col("overdue"), F.col(column)) if overdue else F.col(column)
        return F.coalesce(F.sum(wanted).cast(of_invoice.schema[column].dataType), F.lit(0).cast(of_invoice.schema[column].dataType))

    sums = of_invoice.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_invoices"), F.count_if("overdue").alias("overdue_invoices"),
        total("goods", False).alias("goods"), total("time", False).alias("time"),
        total("goods", True).alias("late_goods"), total("time", True).alias("late_time"),
        F.min("due_date").alias("oldest_due_date"))
    return sums.select("customer_id", "open_invoices", "overdue_invoices",
                       F.col("goods").cast("decimal(18,2)").alias("line_total"), _as_money(F.col("time")).alias("time_cost"),
                       F.col("late_goods").cast("decimal(18,2)").alias("overdue_line_total"),
                       _as_money(F.col("late_time")).alias("overdue_time_cost"), "oldest_due_date")


_MINUTES_SQL = "(" + " - ".join("(" + " - ".join(
    f"coalesce(CAST(substr({c}, 1, 2) AS INTEGER) * 60 + CAST(substr({c}, 4, 2) AS INTEGER), 0)" for c in pair) + ")"
    for pair in (("end_time", "start_time"), ("end_break", "start_break"))) + ")"


def _money_sql(total: str) -> str:
    """``total`` of minutes x rate x 10000 as money, by whole numbers."""
    return f"CAST(sign({total}) * ((2 * abs({total}) + 6000) // 12000) AS DECIMAL(18,0)) / 100.0"


BILL_UNBILLED_TIME_SQL = f"""
WITH l AS (SELECT project_id, count(*) AS logs, CAST(sum({_MINUTES_SQL}) AS HUGEINT) AS m,
                  min(date) AS first_date, max(date) AS last_date
           FROM time_logs WHERE invoice_id IS NULL GROUP BY project_id),
top AS (SELECT coalesce(max(invoice_id), 0) AS n FROM (SELECT invoice_id FROM invoices UNION ALL
                                                        SELECT invoice_id FROM time_logs))
SELECT (SELECT n FROM top) + row_number() OVER (ORDER BY project_id) AS invoice_id, project_id, customer_id,
       default_term_id AS terms_id, logs, m / 60.0 AS hours,
       {_money_sql("(m * CAST(hourly_rate * 10000 AS HUGEINT))")} AS cost, first_date, last_date
FROM l JOIN projects USING (project_id) WHERE default_term_id IS NOT NULL
"""

CUSTOMER_RECEIVABLES_SQL_TEMPLATE = f"""
WITH o AS (SELECT invoice_id, customer_id, due_date, coalesce(due_date < DATE '{{as_of}}', false) AS late FROM invoices
           WHERE invoice_date <= DATE '{{as_of}}' AND (paid_date IS NULL OR CAST(paid_date AS DATE) > DATE '{{as_of}}')),
g AS (SELECT invoice_id, sum(CAST(quantity * unit_price AS DECIMAL(30,8)) * (1 + coalesce(tax_rate, 0))) AS goods
      FROM line_items GROUP BY invoice_id),
t AS (SELECT invoice_id, sum(CAST({_MINUTES_SQL} AS HUGEINT) * CAST(hourly_rate * 10000 AS HUGEINT)) AS cost
      FROM time_logs JOIN projects USING (project_id) GROUP BY invoice_id),
s AS (SELECT customer_id, count(*) AS open_invoices, count(*) FILTER (WHERE late) AS overdue_invoices,
             coalesce(sum(goods), 0) AS goods, CAST(coalesce(sum(cost), 0) AS HUGEINT) AS cost,
             coalesce(sum(goods) FILTER (WHERE late), 0) AS late_goods,
             CAST(coalesce(sum(cost) FILTER (WHERE late), 0) AS HUGEINT) AS late_cost, min(due_date) AS oldest_due_date
      FROM o LEFT JOIN g USING (invoice_id) LEFT JOIN t USING (invoice_id) GROUP BY customer_id)
SELECT customer_id, open_invoices, overdue_invoices, round(goods, 2) AS line_total, {_money_sql("cost")} AS time_cost,
       round(late_goods, 2) AS overdue_line_total, {_money_sql("late_cost")} AS overdue_time_cost, oldest_due_date
FROM s
"""
