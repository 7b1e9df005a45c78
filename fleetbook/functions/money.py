"""Derived money and mileage columns of the cost tables.

All results that the database stores as ``decimal(14,4)`` are rounded half
away from zero, which is what a Spark decimal cast does.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(14,4)"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def to_money(x) -> Column:
    """Round half away from zero to 4 places as ``decimal(14,4)``."""
    return _c(x).cast(MONEY)


def fuel_cost(price, gallons) -> Column:
    """Price per gallon times gallons."""
    return to_money(_c(price) * _c(gallons))


def fuel_economy(miles, gallons) -> Column:
    """Miles per gallon; 0, not NULL, for a fill-up of zero gallons."""
    g = _c(gallons)
    return F.when(g == 0, F.lit(0).cast(MONEY)).otherwise(to_money(_c(miles) / g))


def taxed_parts_cost(*parts_and_rate) -> Column:
    """``s + rate * s`` with ``s`` the sum of the parts; NULL parts and rate are 0."""
    *parts, rate = parts_and_rate
    zero = F.lit(0)
    s = None
    for p in parts:
        term = F.coalesce(_c(p), zero)
        s = term if s is None else s + term
    return to_money(s + F.coalesce(_c(rate), zero) * s)


def service_cost(cost, rate) -> Column:
    """``cost + cost * rate``."""
    c = _c(cost)
    return to_money(c + c * _c(rate))


def taxed_units_cost(cost, quantity, rate) -> Column:
    """``cost * quantity * (1 + rate)``."""
    return to_money(_c(cost) * _c(quantity) * (F.lit(1) + _c(rate)))


def add_months_keep_time(ts, months) -> Column:
    """Add calendar months to a timestamp, clamping to the month's last day and
    keeping the time of day (``add_months`` would drop it)."""
    return F.timestamp_add("MONTH", _c(months), _c(ts))


def line_amounts(quantity, price, rate) -> tuple[Column, Column, Column]:
    """Invoice line (extended, tax, total) in floating point.

    Tax is NULL when the rate is; the total treats a NULL rate as 0.
    """
    q, p, r = _c(quantity).cast("double"), _c(price).cast("double"), _c(rate).cast("double")
    extended = q * p
    tax = q * p * r
    total = q * p * (F.lit(1.0) + F.coalesce(r, F.lit(0.0)))
    return extended, tax, total


def presence_flag(x) -> Column:
    """True when the value is set, never NULL."""
    return _c(x).isNotNull()


def percent_label(ratio_times_100) -> Column:
    """A percentage rounded to 2 places without trailing zeros, plus '%'."""
    r = F.round(_c(ratio_times_100).cast("double"), 2)
    text = F.regexp_replace(F.regexp_replace(F.format_string("%.2f", r), r"0+$", ""), r"\.$", "")
    return F.when(r.isNull(), F.lit(None).cast("string")).otherwise(F.concat(text, F.lit("%")))
