"""Time tracking: worked hours, calendar parts, weekly timesheets and period
posting.

A log's period is (project, year, month, week) of its own date, the week
counted from Sunday with week 1 holding 1 January. Projects listed in
``saturday_projects`` start their week on Saturday: their week starts on the
Saturday before the log's Sunday, and a Saturday log belongs to the week
before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetbook.functions.timecalc import day_name, sunday_week, week_start, worked_hours
from fleetbook.operators.merge import assign_ids, classify, merged_rows, update_from_join
from fleetbook.operators.numbering import global_row_number
from fleetbook.runs import Run

SATURDAY_PROJECTS = (1,)
WEEKDAYS = ("saturday", "sunday", "monday", "tuesday", "wednesday", "thursday", "friday")
_DOW = {"sunday": 1, "monday": 2, "tuesday": 3, "wednesday": 4, "thursday": 5, "friday": 6,
        "saturday": 7}
LOG_COLUMNS = ("time_log_id", "date", "start_time", "start_break", "end_break", "end_time",
               "note", "invoice_id", "project_id", "miles", "car_id")


def hours_column():
    return worked_hours("start_time", "start_break", "end_break", "end_time")


def time_log_hours(logs: DataFrame) -> DataFrame:
    return logs.select("time_log_id", hours_column().alias("hours"))


def time_log_calendar(logs: DataFrame) -> DataFrame:
    """Every log without its posting link, plus calendar parts and hours."""
    return logs.select(*LOG_COLUMNS,
                       F.year("date").alias("year"), F.month("date").alias("month"),
                       sunday_week("date").alias("week"), F.dayofweek("date").alias("dow"),
                       day_name("date").alias("day_of_week"), hours_column().alias("hours"))


def weekly_timesheets(logs: DataFrame,
                      saturday_projects: Sequence[int] = SATURDAY_PROJECTS) -> DataFrame:
    """Hours per weekday per (invoice, project, year, month, week, first day),
    with the project-week's miles and hours repeated on each invoice's row."""
    cal = time_log_calendar(logs)
    sat = F.col("project_id").isin(list(saturday_projects)) if saturday_projects else F.lit(False)
    week = F.when(sat & (F.col("dow") == 7), F.col("week") - 1).otherwise(F.col("week"))
    first = F.when(sat, F.date_sub("date", F.col("dow"))).otherwise(
        F.date_sub("date", F.col("dow") - 1))
    fixed = cal.select("invoice_id", "project_id", "year", "month", week.alias("week"),
                       first.alias("first_of_week"), "dow", "miles", "hours")
    group = ["invoice_id", "project_id", "year", "month", "week", "first_of_week"]
    per_row = fixed.groupBy(*group).agg(
        *[F.sum(F.when(F.col("dow") == _DOW[d], F.col("hours"))).alias(d) for d in WEEKDAYS])
    totals = fixed.groupBy("project_id", "year", "month", "week").agg(
        F.sum("miles").alias("miles"), F.sum("hours").alias("total_hours"))
    sheet = per_row.join(totals, ["project_id", "year", "month", "week"], "inner")
    order = [F.col("year"), F.col("month"), F.col("week"), F.col("project_id"),
             F.col("invoice_id").asc_nulls_first(), F.col("first_of_week").asc_nulls_first()]
    numbered = global_row_number(sheet, order, "row_order")
    return numbered.select(*group, "miles", "total_hours", *WEEKDAYS, "row_order")


def project_monthly_hours(logs: DataFrame) -> DataFrame:
    h = hours_column()
    return logs.groupBy("project_id", F.year("date").alias("year"),
                        F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("logs"), F.sum(h).alias("hours"),
        F.sum(F.when(F.col("invoice_id").isNotNull(), h)).alias("billed_hours"),
        F.sum("miles").alias("miles"),
        F.count(F.when(F.col("reported_time_log_id").isNull(), F.lit(1))).alias("unposted"))


def invoice_time_summary(logs: DataFrame) -> DataFrame:
    billed = logs.where(F.col("invoice_id").isNotNull())
    per_project = billed.groupBy("invoice_id", "project_id").agg(
        F.count(F.lit(1)).alias("logs"), F.sum(hours_column()).alias("hours"),
        F.sum("miles").alias("miles"), F.min("date").alias("first_date"),
        F.max("date").alias("last_date"))
    # Pre-aggregated per (invoice, project): the project list per invoice holds
    # one entry per distinct project, never one per log.
    return per_project.groupBy("invoice_id").agg(
        F.sum("logs").cast("bigint").alias("logs"), F.sum("hours").alias("hours"),
        F.sum("miles").alias("miles"), F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sort_array(F.collect_list("project_id")).alias("projects"))


# ---------------------------------------------------------------- posting

PERIOD_KEY = ("project_id", "year", "month", "week")


def _keyed(logs: DataFrame) -> DataFrame:
    return logs.withColumns({"year": F.year("date"), "month": F.month("date"),
                             "week": sunday_week("date")})


def existing_headers(logs: DataFrame) -> DataFrame:
    """Headers named by posted logs, with the period key of their logs."""
    posted = _keyed(logs).where(F.col("reported_time_log_id").isNotNull())
    return posted.groupBy("reported_time_log_id", *PERIOD_KEY).agg(
        F.min("date").alias("_fb_first_date"))


def new_period_headers(logs: DataFrame,
                       saturday_projects: Sequence[int] = SATURDAY_PROJECTS) -> DataFrame:
    """One header per period key of unposted logs that has none yet, numbered
    above the highest header id in key order."""
    keyed = _keyed(logs)
    existing = existing_headers(logs)
    unposted = keyed.where(F.col("reported_time_log_id").isNull())
    periods = unposted.groupBy(*PERIOD_KEY).agg(F.min("date").alias("_fb_first_date"))
    missing = periods.join(existing.select(*PERIOD_KEY).distinct(), list(PERIOD_KEY),
                           "left_anti")
    highest = F.coalesce(logs.agg(F.max("reported_time_log_id")).scalar(), F.lit(0))
    numbered = global_row_number(missing, [F.col(c) for c in PERIOD_KEY],
                                 "reported_time_log_id", offset=highest)
    return numbered.select("reported_time_log_id", *PERIOD_KEY,
                           week_start("_fb_first_date", _saturday(saturday_projects)).alias("first_of_week"))


def link_logs(logs: DataFrame, headers: DataFrame) -> DataFrame:
    """Set each unposted log's header from its period key; others unchanged."""
    linked = update_from_join(_keyed(logs), headers, PERIOD_KEY, "reported_time_log_id",
                              "reported_time_log_id",
                              where=F.col("reported_time_log_id").isNull())
    return linked.select(*logs.columns)


def link_late_logs(logs: DataFrame) -> DataFrame:
    """Unposted logs join headers that already exist; nothing else changes."""
    linked = link_logs(logs, existing_headers(logs))
    return linked.select("time_log_id", "reported_time_log_id")


def post_time_periods(logs: DataFrame,
                      saturday_projects: Sequence[int] = SATURDAY_PROJECTS) -> DataFrame:
    """Every log with its header after posting (lazy form of ``post_periods``)."""
    headers = existing_headers(logs).select("reported_time_log_id", *PERIOD_KEY).unionByName(
        new_period_headers(logs, saturday_projects).select("reported_time_log_id", *PERIOD_KEY))
    return link_logs(logs, headers).select("time_log_id", "reported_time_log_id")


def post_periods(spark: SparkSession, logs: DataFrame, out: str,
                 saturday_projects: Sequence[int] = SATURDAY_PROJECTS) -> DataFrame:
    """Post unposted logs, writing ``headers`` first and then the relinked
    ``time_logs``, and publish both below ``out``. Header ids are a pure
    function of the input, so a rerun after a stop gives the same result."""
    run = Run(spark, out)
    run.write(new_period_headers(logs, saturday_projects), "headers")
    written = run.read("headers")
    headers = existing_headers(logs).select("reported_time_log_id", *PERIOD_KEY) \
        .unionByName(written.select("reported_time_log_id", *PERIOD_KEY))
    run.write(link_logs(logs, headers), "time_logs")
    run.publish()
    return run.read("time_logs")


def _saturday(projects: Sequence[int]):
    return F.col("project_id").isin(list(projects)) if projects else F.lit(False)


def sync_headers(headers: DataFrame, logs: DataFrame,
                 saturday_projects: Sequence[int] = SATURDAY_PROJECTS) -> DataFrame:
    """The headers made equal to the periods that have logs, matched by period.

    A matched header keeps its id and takes the period's first day; of several
    headers of one period the lowest id stays. New ones are numbered above the
    highest id in order of the period."""
    columns = ["reported_time_log_id", *PERIOD_KEY, "first_of_week"]
    once = headers.groupBy(*PERIOD_KEY).agg(
        F.min(F.struct("reported_time_log_id", "first_of_week")).alias("_fb_h")).select(*PERIOD_KEY, "_fb_h.*")
    periods = _keyed(logs).groupBy(*PERIOD_KEY).agg(F.min("date").alias("date")).select(
        F.lit(None).cast("bigint").alias("reported_time_log_id"), *PERIOD_KEY,
        week_start("date", _saturday(saturday_projects)).alias("first_of_week"))
    merged = merged_rows(classify(once, periods, PERIOD_KEY, columns, compare_columns=["first_of_week"],
                                  keep_target=["reported_time_log_id"]))
    highest = headers.agg(F.coalesce(F.max("reported_time_log_id"), F.lit(0))).first()[0]
    new = assign_ids(merged.where("reported_time_log_id IS NULL"), "reported_time_log_id",
                     [F.col(c) for c in PERIOD_KEY], F.lit(highest))
    return merged.where("reported_time_log_id IS NOT NULL").unionByName(new).select(columns)


def sync_period_headers(spark: SparkSession, headers: DataFrame, logs: DataFrame, out: str,
                        saturday_projects: Sequence[int] = SATURDAY_PROJECTS) -> DataFrame:
    """Write the new ``headers``, then all ``time_logs`` linked to the header of
    their period, and publish both below ``out``. Returns the headers; a rerun
    on the result changes nothing."""
    run = Run(spark, out)
    run.write(sync_headers(headers, logs, saturday_projects), "headers")
    linked = update_from_join(_keyed(logs), run.read("headers"), PERIOD_KEY, "reported_time_log_id",
                              "reported_time_log_id")
    run.write(linked.select(*logs.columns), "time_logs")
    run.publish()
    return run.read("headers")


# ---------------------------------------------------------------- SQL of the results

_WEEK_SQL = ("CAST(floor((dayofyear(date) + dayofweek(date_trunc('year', date)) + 1 - 2) / 7) + 1 "
             "AS INTEGER)")
_HOURS_SQL = """(((coalesce(CAST(substr(end_time, 1, 2) AS INTEGER) * 60 + CAST(substr(end_time, 4, 2) AS INTEGER), 0)
   - coalesce(CAST(substr(start_time, 1, 2) AS INTEGER) * 60 + CAST(substr(start_time, 4, 2) AS INTEGER), 0))
  - (coalesce(CAST(substr(end_break, 1, 2) AS INTEGER) * 60 + CAST(substr(end_break, 4, 2) AS INTEGER), 0)
   - coalesce(CAST(substr(start_break, 1, 2) AS INTEGER) * 60 + CAST(substr(start_break, 4, 2) AS INTEGER), 0))) / 60.0)"""

SYNC_PERIOD_HEADERS_SQL = f"""
WITH p AS (SELECT project_id, year(date) AS year, month(date) AS month, {_WEEK_SQL} AS week,
                  CAST(min(date - CAST(dayofweek(date) + CASE WHEN project_id = 1 THEN 1 ELSE 0 END AS INTEGER)) AS DATE)
                    AS first_of_week
           FROM time_logs GROUP BY 1, 2, 3, 4),
h AS (SELECT project_id, year, month, week, min(reported_time_log_id) AS id FROM reported_time_logs GROUP BY ALL),
j AS (SELECT p.*, h.id FROM p LEFT JOIN h USING (project_id, year, month, week))
SELECT coalesce(id, (SELECT coalesce(max(reported_time_log_id), 0) FROM reported_time_logs)
                    + row_number() OVER (PARTITION BY id IS NULL ORDER BY project_id, year, month, week))
         AS reported_time_log_id, project_id, year, month, week, first_of_week
FROM j
"""

TIME_LOG_HOURS_SQL = f"SELECT time_log_id, {_HOURS_SQL} AS hours FROM time_logs"

TIME_LOG_CALENDAR_SQL = f"""
SELECT time_log_id, date, start_time, start_break, end_break, end_time, note, invoice_id,
       project_id, miles, car_id, year(date) AS year, month(date) AS month,
       {_WEEK_SQL} AS week, CAST(dayofweek(date) + 1 AS INTEGER) AS dow,
       dayname(date) AS day_of_week, {_HOURS_SQL} AS hours
FROM time_logs
"""

PROJECT_MONTHLY_HOURS_SQL = f"""
SELECT project_id, year(date) AS year, month(date) AS month, count(*) AS logs,
       sum({_HOURS_SQL}) AS hours,
       sum(CASE WHEN invoice_id IS NOT NULL THEN {_HOURS_SQL} END) AS billed_hours,
       sum(miles) AS miles, count(*) FILTER (WHERE reported_time_log_id IS NULL) AS unposted
FROM time_logs GROUP BY 1, 2, 3
"""

INVOICE_TIME_SUMMARY_SQL = f"""
SELECT invoice_id, count(*) AS logs, sum({_HOURS_SQL}) AS hours, sum(miles) AS miles,
       min(date) AS first_date, max(date) AS last_date,
       list_sort(list(DISTINCT project_id)) AS projects
FROM time_logs WHERE invoice_id IS NOT NULL GROUP BY invoice_id
"""

WEEKLY_TIMESHEETS_SQL = f"""
WITH cal AS (
  SELECT *, year(date) AS y, month(date) AS m, {_WEEK_SQL} AS w,
         CAST(dayofweek(date) + 1 AS INTEGER) AS dow, {_HOURS_SQL} AS h
  FROM time_logs),
fx AS (
  SELECT invoice_id, project_id, y AS year, m AS month,
         CASE WHEN project_id IN (1) AND dow = 7 THEN w - 1 ELSE w END AS week,
         CASE WHEN project_id IN (1) THEN date - dow ELSE date - (dow - 1) END AS first_of_week,
         dow, miles, h
  FROM cal),
sheet AS (
  SELECT invoice_id, project_id, year, month, week, first_of_week,
         sum(h) FILTER (WHERE dow = 7) AS saturday, sum(h) FILTER (WHERE dow = 1) AS sunday,
         sum(h) FILTER (WHERE dow = 2) AS monday, sum(h) FILTER (WHERE dow = 3) AS tuesday,
         sum(h) FILTER (WHERE dow = 4) AS wednesday, sum(h) FILTER (WHERE dow = 5) AS thursday,
         sum(h) FILTER (WHERE dow = 6) AS friday
  FROM fx GROUP BY 1, 2, 3, 4, 5, 6),
tot AS (SELECT project_id, year, month, week, sum(miles) AS miles, sum(h) AS total_hours
        FROM fx GROUP BY 1, 2, 3, 4)
SELECT s.invoice_id, s.project_id, s.year, s.month, s.week, CAST(s.first_of_week AS DATE) AS first_of_week,
       t.miles, t.total_hours, s.saturday, s.sunday, s.monday, s.tuesday, s.wednesday,
       s.thursday, s.friday,
       row_number() OVER (ORDER BY s.year, s.month, s.week, s.project_id,
                          s.invoice_id NULLS FIRST, s.first_of_week NULLS FIRST) AS row_order
FROM sheet s JOIN tot t USING (project_id, year, month, week)
"""

_KEYED_SQL = f"SELECT *, year(date) AS year, month(date) AS month, {_WEEK_SQL} AS week FROM time_logs"

NEW_PERIOD_HEADERS_SQL = f"""
WITH k AS ({_KEYED_SQL}),
existing AS (SELECT DISTINCT project_id, year, month, week FROM k
             WHERE reported_time_log_id IS NOT NULL),
missing AS (
  SELECT project_id, year, month, week, min(date) AS first_date FROM k
  WHERE reported_time_log_id IS NULL GROUP BY 1, 2, 3, 4),
todo AS (SELECT m.* FROM missing m ANTI JOIN existing e USING (project_id, year, month, week))
SELECT (SELECT coalesce(max(reported_time_log_id), 0) FROM time_logs)
         + row_number() OVER (ORDER BY project_id, year, month, week) AS reported_time_log_id,
       project_id, year, month, week,
       CAST(first_date - CAST(dayofweek(first_date) + CASE WHEN project_id IN (1) THEN 1 ELSE 0 END
                              AS INTEGER) AS DATE) AS first_of_week
FROM todo
"""

POST_TIME_PERIODS_SQL = f"""
WITH k AS ({_KEYED_SQL}),
existing AS (SELECT DISTINCT reported_time_log_id, project_id, year, month, week FROM k
             WHERE reported_time_log_id IS NOT NULL),
todo AS (
  SELECT project_id, year, month, week FROM k WHERE reported_time_log_id IS NULL
  GROUP BY 1, 2, 3, 4),
fresh AS (
  SELECT t.*, (SELECT coalesce(max(reported_time_log_id), 0) FROM time_logs)
              + row_number() OVER (ORDER BY project_id, year, month, week) AS reported_time_log_id
  FROM todo t ANTI JOIN existing e USING (project_id, year, month, week)),
headers AS (SELECT reported_time_log_id, project_id, year, month, week FROM existing
            UNION ALL SELECT reported_time_log_id, project_id, year, month, week FROM fresh)
SELECT k.time_log_id, coalesce(k.reported_time_log_id, h.reported_time_log_id) AS reported_time_log_id
FROM k LEFT JOIN headers h
  ON k.reported_time_log_id IS NULL AND h.project_id = k.project_id AND h.year = k.year
 AND h.month = k.month AND h.week = k.week
"""
