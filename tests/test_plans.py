"""Physical plans of every job: no Cartesian products or nested-loop joins, and
Python only where the XML check needs it."""

import pytest

from fleetbook import jobs

WRITING = {"post_time_periods", "export_cars_xml_rows", "export_table_snapshots",
           "sync_cars_from_snapshot", "sync_drivers_from_snapshot", "sync_vehicle_tables",
           "stream_fill_up_ingest", "stream_loan_balances", "stream_monthly_car_costs",
           "stream_snapshot_validation", "loan_transaction_chains", "station_alias_groups"}
PYTHON_ALLOWED = {"validate_terms_rules_xml"}
LAZY = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
              and n not in WRITING and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__)


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_shape(spark, sf0001, name):
    plan = plan_text(getattr(jobs, name)(spark, sf0001))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if name not in PYTHON_ALLOWED:
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_every_job_is_checked_or_writes():
    assert len(LAZY) + len(WRITING) >= 69
