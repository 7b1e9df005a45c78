"""Calendar parts and worked time.

Times of day are text ``HH:mm:ss`` with an optional fraction. The week number
counts weeks that start on Sunday, week 1 holding 1 January (range 1-54); it
is not the ISO week.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def minute_of_day(t) -> Column:
    """``hour * 60 + minute`` of a ``HH:mm:ss`` text; NULL counts as midnight.

    Seconds and fractions are ignored, so the difference of two values counts
    minute boundaries crossed.
    """
    t = _c(t)
    hours = F.substring(t, 1, 2).cast("int")
    minutes = F.substring(t, 4, 2).cast("int")
    return F.coalesce(hours * 60 + minutes, F.lit(0))


def worked_hours(start, break_start, break_end, end) -> Column:
    """Shift minutes less break minutes, over 60.

    The rule is kept as stated even where it gives odd values: an open or an
    overnight shift is negative and an unfinished break adds time.
    """
    shift = minute_of_day(end) - minute_of_day(start)
    pause = minute_of_day(break_end) - minute_of_day(break_start)
    return ((shift - pause) / F.lit(60.0)).cast("double")


def sunday_week(d) -> Column:
    """Week of the year, weeks starting Sunday, week 1 holding 1 January."""
    d = _c(d)
    first_dow = F.dayofweek(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) + first_dow - 2) / 7) + 1).cast("int")


def day_name(d) -> Column:
    """English day name, 'Sunday' .. 'Saturday'."""
    return F.date_format(_c(d), "EEEE")


def week_start(d, saturday: Column | bool = False) -> Column:
    """The Sunday on or before the date, or the Saturday before that Sunday."""
    d = _c(d)
    sunday = F.date_sub(d, F.dayofweek(d) - 1)
    if isinstance(saturday, bool):
        return F.date_sub(sunday, 1) if saturday else sunday
    return F.when(saturday, F.date_sub(sunday, 1)).otherwise(sunday)
