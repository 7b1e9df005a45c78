"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("drivers", "cars", "stations", "fill_ups", "oil_changes", "other_services", "tires",
          "car_payments", "maintenance_schedules", "time_logs", "loan_transactions",
          "snapshot_records", "projects", "invoices", "line_items", "reported_time_logs")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        v = v.asDict()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, float) else f"{v:.6g}")
                 for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            a, b = float(a), float(b)
        except (TypeError, ValueError):
            return False
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def compare(spark_df, sql: str, folder: str) -> list[str]:
    """Differences between the two results as a list of messages (empty when equal)."""
    cols = spark_df.columns
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    con = duck(folder)
    rel = con.sql(sql)
    want_cols = [c.lower() for c in rel.columns]
    if [c.lower() for c in cols] != want_cols:
        return [f"columns differ: {cols} vs {rel.columns}"]
    want = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    problems = []
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    got.sort(key=_key)
    want.sort(key=_key)
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            problems.append(f"row differs: {g} vs {w}")
            if len(problems) > 5:
                break
    return problems
