"""Approximate reports within their stated error, and the record hash against hashlib."""

import hashlib

from pyspark.sql import functions as F

from costweave.operators import reports
from costweave.plans import billing_jobs
from costweave.plans.inputs import BillStages


def test_record_hash_brute_force(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    got = {(r.file_id, r.line_no): r.record_hash for r in billing_jobs.record_hash(spark, base).collect()}
    items = BillStages(spark, base).items.select("file_id", "line_no", "record_id").collect()
    for r in items:
        want = None if r.record_id is None else hashlib.sha512(r.record_id.encode("utf-8")).hexdigest()[:8]
        assert got[(r.file_id, r.line_no)] == want


def test_approx_distinct_within_five_percent(spark, data_dir):
    traced = BillStages(spark, f"{data_dir}/sf0.1").traced
    approx = {(r.bill_month, r.project): r.resources for r in reports.approx_distinct_resources(traced).collect()}
    exact = {(r.bill_month, r.project): r.n for r in traced.groupBy("bill_month", "project")
             .agg(F.countDistinct("resource_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(approx[key] - n) <= max(0.05 * n, 0) + (0 if n == 0 else 0.5)


def test_quantiles_within_rank_error(spark, data_dir):
    alloc = BillStages(spark, f"{data_dir}/sf0.01").allocated
    got = reports.cost_quantiles(alloc).collect()
    rows = alloc.where(F.col("resource_id").isNotNull() & F.col("unblended_cost").isNotNull()).select(
        "platform", "instance_type", "unblended_cost").toPandas()
    for r in got:
        sel = rows[(rows.platform.fillna("\0") == (r.platform or "\0"))
                   & (rows.instance_type.fillna("\0") == (r.instance_type or "\0"))]["unblended_cost"]
        assert len(sel) == r.line_count
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert (sel <= v).mean() >= q - 0.01
            assert (sel < v).mean() <= q + 0.01


def test_heavy_hitters_bounds(spark, data_dir):
    norm = BillStages(spark, f"{data_dir}/sf0.01").normalized
    got = {(r.bill_month, r.resource_id) for r in reports.heavy_hitter_resources(norm).collect()}
    pdf = norm.select("bill_month", "resource_id", "unblended_cost").toPandas()
    month = pdf.groupby("bill_month")["unblended_cost"].sum()
    res = pdf.dropna(subset=["resource_id"]).groupby(["bill_month", "resource_id"])["unblended_cost"].sum()
    for (m, rid), cost in res.items():
        share = cost / month[m]
        if share >= 0.01:
            assert (m, rid) in got
        if (m, rid) in got:
            assert share >= 0.009
