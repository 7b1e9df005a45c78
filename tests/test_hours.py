"""Time logs: timesheet weeks for Saturday-start projects and posting laws."""

import datetime as dt

from pyspark.sql import functions as F
from fleetbook.plans import hours
from fleetbook.tables import read_table

SCHEMA = ("time_log_id bigint, date date, start_time string, start_break string, "
          "end_break string, end_time string, note string, invoice_id bigint, "
          "project_id bigint, miles double, car_id bigint, reported_time_log_id bigint")


def log(i, day, project, invoice=None, reported=None, miles=None):
    return (i, day, "09:00:00", None, None, "10:00:00", None, invoice, project, miles, None,
            reported)


def test_saturday_project_weeks(spark):
    rows = [log(1, dt.date(2024, 1, 6), 1), log(2, dt.date(2024, 1, 7), 1, miles=3.0),
            log(3, dt.date(2024, 1, 8), 1), log(4, dt.date(2024, 1, 13), 1, miles=4.0),
            log(5, dt.date(2024, 1, 8), 2)]
    sheet = hours.weekly_timesheets(spark.createDataFrame(rows, SCHEMA))
    got = {(r.project_id, r.week, r.first_of_week): r for r in sheet.collect()}
    # Saturday 13th moves to the week before and gets its own row.
    sat = got[(1, 1, dt.date(2024, 1, 6))]
    assert sat.saturday == 1.0 and sat.monday is None
    week2 = got[(1, 2, dt.date(2024, 1, 6))]
    assert (week2.sunday, week2.monday, week2.total_hours, week2.miles) == (1.0, 1.0, 2.0, 3.0)
    # The Saturday counts in the previous week's totals.
    assert sat.total_hours == 1.0 and sat.miles == 4.0
    assert got[(2, 2, dt.date(2024, 1, 7))].monday == 1.0
    assert sorted(r.row_order for r in sheet.collect()) == list(range(1, len(got) + 1))


def test_posting_twice_changes_nothing(spark, sf001):
    logs = read_table(spark, sf001, "time_logs")
    posted = hours.post_time_periods(logs)
    relinked = logs.drop("reported_time_log_id").join(posted, "time_log_id")
    again = hours.post_time_periods(relinked)
    assert posted.exceptAll(again).count() == 0 and again.exceptAll(posted).count() == 0
    assert posted.where(F.col("reported_time_log_id").isNull()).count() == 0
    assert hours.new_period_headers(relinked).count() == 0


def test_late_logs_join_existing_headers(spark):
    rows = [log(1, dt.date(2015, 3, 3), 2, reported=10), log(2, dt.date(2015, 3, 4), 2),
            log(3, dt.date(2015, 4, 4), 2)]
    got = {r.time_log_id: r.reported_time_log_id for r in
           hours.link_late_logs(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {1: 10, 2: 10, 3: None}
