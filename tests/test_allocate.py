"""Pooling, untagged spread and bill period on a hand-computed bill."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from costweave.operators import allocate as A

EC2 = "Amazon Elastic Compute Cloud"
VAT = "税金 VAT 类型"
ROUND = "由于整合账单和小时行项目计算流程，该行项目包含舍入错误。"
SCHEMA = ("payer_account_id string, bill_month string, file_id long, line_no long, line_seq long, "
          "product_name string, usage_type string, item_description string, usage_quantity double, "
          "unblended_cost double, resource_id string, project string, usage_start timestamp_ntz, "
          "usage_end timestamp_ntz")


def _ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture
def bill(spark):
    t = _ts("2024-01-10 00:00:00")
    rows = [
        (EC2, "BoxUsage:m4.large", "Linux on demand", 10.0, 20.0, "i-a", "alpha", t, t),
        (EC2, "HeavyUsage:m4.xlarge", "Linux reserved", 5.0, 0.0, "i-b", "beta", _ts("2024-01-20 05:00:00"), t),
        (EC2, "HeavyUsage:m4.xlarge", "Linux reserved fee", 744.0, 60.0, None, None, t, t),
        (EC2, "CW:MetricMonitorUsage", "per metric", 1.0, 4.0, "arn:instance/i-a", "alpha", t, t),
        ("Amazon Simple Storage Service", "TimedStorage-ByteHrs", "storage", 100.0, 16.0, "bucket-1", None, t, t),
        (None, None, VAT, None, 7.0, None, None, _ts("2024-01-01 00:00:00"), _ts("2024-01-31 23:59:59")),
        ("AWS Support", "Dollar", "Recurring Fee", 1.0, 20.0, None, None, _ts("2024-02-01 00:00:00"), t),
        (None, None, ROUND, None, -1.0, None, None, None, None),
    ]
    data = [("p", "2024-01", 1, i, i, *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def test_pooling_and_spread(spark, bill):
    tags = spark.createDataFrame([("alpha", "g", "d", 1), ("beta", "g", "d", 2)],
                                 "project string, project_group string, cost_division string, line_no long")
    lines = A.amortize_costs(A.classify(A.join_cost_tags(bill, tags)))
    figures = A.bill_figures(lines)
    out = A.spread_untagged_costs(lines, A.untagged_rate(figures))
    got = {r.line_no: (r.adjusted_cost, r.total_cost) for r in out.collect()}
    expected = {0: (40.0, 60.0), 1: (40.0, 60.0), 2: (0.0, 0.0), 3: (4.0, 6.0), 4: (16.0, 0.0),
                5: (7.0, 0.0), 6: (20.0, 0.0), 7: (-1.0, 0.0)}
    for k, (adj, tot) in expected.items():
        assert got[k][0] == pytest.approx(adj)
        assert got[k][1] == pytest.approx(tot)
    sums = out.agg(F.sum("unblended_cost"), F.sum("adjusted_cost"), F.sum("total_cost")).first()
    assert sums[0] == pytest.approx(126.0) and sums[1] == pytest.approx(126.0) and sums[2] == pytest.approx(126.0)


def test_bill_period(spark, bill):
    lines = A.classify(bill).withColumn("adjusted_cost", F.col("unblended_cost"))
    row = A.bill_period(A.bill_figures(lines)).first()
    assert row.bill_start == _ts("2024-01-01 00:00:00")
    assert row.bill_stop == _ts("2024-01-20 06:00:00")
    assert row.bill_terminate == _ts("2024-02-01 00:00:00")
    assert row.bill_cycle == "2024-01"
    assert row.hours_left == 282


def test_untagged_rate_guards(spark):
    figures = spark.createDataFrame([("p", "m1", 10.0, 0.0), ("p", "m2", 10.0, 10.0), ("p", "m3", 10.0, 4.0)],
                                    "payer_account_id string, bill_month string, total_cost_sum double, "
                                    "untagged_cost_sum double")
    rates = {r.bill_month: r.untagged_rate for r in A.untagged_rate(figures).collect()}
    assert rates == {"m1": 1.0, "m2": 1.0, "m3": pytest.approx(10.0 / 6.0)}


def test_pool_without_usage_keeps_unblended(spark):
    rows = [("p", "2024-01", 1, 0, 0, EC2, "BoxUsage:m4.large", "Linux", None, 5.0, "i-x", "a", None, None),
            ("p", "2024-01", 1, 1, 1, EC2, "BoxUsage:m4.large", "Linux", 3.0, 7.0, None, None, None, None)]
    lines = A.amortize_costs(A.classify(spark.createDataFrame(rows, SCHEMA)))
    assert sorted(r.adjusted_cost for r in lines.collect()) == [5.0, 7.0]


def test_tiny_and_huge_usage_share_their_pool_cost(spark):
    """A pool's cost follows usage, whether it counts a few bytes in gigabytes or very many requests."""
    for unit in (1e-10, 1.0, 1e20):
        rows = [("p", "2024-01", "S3", "S3", "s", "r-1", unit, 3.0, "a"), ("p", "2024-01", "S3", "S3", "s", "r-2", 3 * unit, 1.0, "b"),
                ("p", "2024-01", "S3", "S3", "s", "r-3", None, 0.0, "c"), ("p", "2024-01", "S3", "S3", "s", None, None, 4.0, "d")]
        lines = spark.createDataFrame(rows, "payer_account_id string, bill_month string, product_name string, platform string, "
                                      "instance_series string, resource_id string, instance_usage double, unblended_cost double, project string")
        stamps = [F.lit(None).cast("timestamp_ntz").alias(c) for c in ("usage_start", "usage_end")]
        lines = lines.select("*", *stamps, F.lit("storage").alias("item_description"))
        found = A.apply_allocation(lines, A.allocation_table(A.pool_splits(lines))).collect()
        assert {row.project: row.adjusted_cost and round(row.adjusted_cost, 9) for row in found} == {"a": 2.0, "b": 6.0, "c": None, "d": 0.0}
