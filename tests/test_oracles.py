"""Each job with a SQL statement of its result equals that statement run by
DuckDB over the same Parquet tables."""

import datetime as dt
import os

import pytest

from fleetbook import jobs
from .oracle import compare


def test_asof_instants_are_fixed():
    assert jobs.LOAN_ASOF == dt.datetime(2016, 6, 30)
