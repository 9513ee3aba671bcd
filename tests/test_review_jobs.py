"""Cost review jobs against their reference SQL, and on small made-up bills whose results were worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from costweave.operators import fleet, ownership, reconcile, reservations
from costweave.plans import review_jobs as jobs
from costweave.plans import review_reference_sql as ref
from tests.test_reference_sql import _duck, _rows, _same


@pytest.mark.parametrize("name, sql", [
    ("reservation_demand", ref.FURTHER_RESERVATION_HOURS), ("bill_total_reconciliation", ref.STATED_AND_SUMMED_TOTALS),
    ("resource_project_history", ref.RESOURCE_PROJECT_SPANS), ("idle_spend_report", ref.IDLE_RESOURCE_COST)])
def test_job_equals_reference_sql(spark, data_dir, name, sql):
    base = f"{data_dir}/sf0.01"
    want = _duck(base).execute(sql).df()
    got = getattr(jobs, name)(spark, base).select(*want.columns).toPandas()
    assert _same(_rows(got), _rows(want)) and len(want)


def test_demand_counts_instances_per_hour(spark):
    runs = {"i-1": [0, 1, 2], "i-2": [1, 1, 2], "i-3": [2]}
    rows = [("Amazon Elastic Compute Cloud", "APN1-BoxUsage:m3.large", "N", name, dt.datetime(2024, 2, 1, hour, 59), "p", "Linux")
            for name, hours in runs.items() for hour in hours]
    rows += [(*rows[0][:2], "Y", *rows[0][3:]), (*rows[0][:3], None, *rows[0][4:]), (*rows[0][:4], None, *rows[0][5:])]
    bill = spark.createDataFrame(rows, "product_name string, usage_type string, reserved_instance string, resource_id string, "
                                 "usage_start timestamp_ntz, payer_account_id string, item_description string")
    found = sorted((r.nth, r.hours_used, round(r.utilisation * 29 * 24)) for r in reservations.reservation_demand(bill).collect())
    assert found == [(1, 3, 3), (2, 2, 2), (3, 1, 1)]


def test_totals_match_null_ids_only_with_null(spark):
    rows = [(1, "LineItem", "a", None, 1.0), (2, "Rounding", "a", "x", 0.5), (3, "LineItem", None, "x", 4.0), (4, "LineItem", None, "x", None),
            (5, "AccountTotal", "a", None, 1.5), (6, "AccountTotal", None, None, 9.0), (7, "AccountTotal", "b", None, 2.0),
            (8, "InvoiceTotal", None, None, None), (9, "StatementTotal", None, None, 5.5), (10, "StatementTotal", None, None, 5.5)]
    items = spark.createDataFrame([(1, "p", *row) for row in rows], "file_id long, payer_account_id string, line_no long, record_type string, "
                                  "linked_account_id string, invoice_id string, unblended_cost double")
    files = spark.createDataFrame([(1, "2024-01")], "file_id long, bill_month string")
    found = sorted((r.line_no, r.summed_cost, r.difference, r.line_count) for r in reconcile.bill_total_reconciliation(items, files).collect())
    assert found == [(5, 1.5, 0.0, 2), (6, 4.0, 5.0, 2), (7, 0.0, 2.0, 0), (8, 1.0, None, 1), (9, 5.5, 0.0, 4), (10, 5.5, 0.0, 4)]


def test_spans_end_at_gaps_and_changes(spark):
    months = [("2023-11", "a"), ("2023-12", "a"), ("2024-01", "b"), ("2024-03", "b"), ("2024-04", None), ("2024-05", None), ("2024-06", "a")]
    rows = [("p", month, "r", 2, project, 1.0) for month, project in months] + [("p", "2023-11", "r", 3, "z", None), ("p", "2024-01", None, 1, "a", 1.0)]
    bill = spark.createDataFrame(rows, "payer_account_id string, bill_month string, resource_id string, line_seq long, project string, unblended_cost double")
    found = sorted((r.from_month, r.to_month, r.project, r.unblended_cost, r.line_count) for r in ownership.resource_project_history(bill).collect())
    assert found == [("2023-11", "2023-12", "a", 2.0, 3), ("2024-01", "2024-01", "b", 1.0, 1), ("2024-03", "2024-03", "b", 1.0, 1),
                     ("2024-04", "2024-05", None, 2.0, 2), ("2024-06", "2024-06", "a", 1.0, 1)]


def test_billed_names_of_balancers(spark):
    ids = ["arn:aws:elb:x:123:loadbalancer/web", "vol-1", "arn:aws:s3:::bucket"]
    df = spark.createDataFrame([(i,) for i in ids], "resource_id string")
    assert [r[0] for r in df.select(fleet.bill_key(F.col("resource_id"))).collect()] == ["123:loadbalancer/web", *ids[1:]]
