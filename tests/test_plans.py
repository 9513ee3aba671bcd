"""Plan shape of the main bill jobs: no Python evaluation, no unpartitioned window, no nested-loop join."""

import re

import pytest

from costweave.plans import billing_jobs, fleet_jobs

JOBS = [billing_jobs.allocate_costs, billing_jobs.cost_by_division_month, billing_jobs.top_resources_by_cost,
        billing_jobs.cost_anomalies, billing_jobs.trace_from_next_month, billing_jobs.bill_line_checks,
        fleet_jobs.instance_exposure]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, data_dir, job):
    df = job(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    assert not re.search(r"Window \[[^\n]*\], \[\], \[", plan)


def test_scan_prunes_columns(spark, data_dir):
    df = billing_jobs.daily_cost_by_account(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "bill_items.parquet" in line]
    assert scans
    for line in scans:
        schema = re.search(r"ReadSchema: (\S+)", line).group(1)
        assert "item_description" not in schema and "user_name" not in schema
