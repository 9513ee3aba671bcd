"""Invariants of the allocated bill and partition independence."""

import pytest
from pyspark.sql import functions as F

from costweave.plans.inputs import BillStages


def test_per_bill_sums_agree(spark, data_dir):
    alloc = BillStages(spark, f"{data_dir}/sf0.01").allocated
    sums = alloc.groupBy("payer_account_id", "bill_month").agg(
        F.sum("unblended_cost").alias("u"), F.sum("adjusted_cost").alias("a"), F.sum("total_cost").alias("t"),
        F.sum(F.when(F.col("project").isNotNull(), F.col("adjusted_cost"))).alias("tagged")).collect()
    for r in sums:
        assert r.a == pytest.approx(r.u, rel=1e-9, abs=1e-6)
        if r.tagged:
            assert r.t == pytest.approx(r.a, rel=1e-9, abs=1e-6)


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    cols = ["file_id", "line_no", "project", "adjusted_cost", "total_cost"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(tuple(r) for r in BillStages(spark, base).allocated.select(*cols).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = sorted(tuple(r) for r in BillStages(spark, base).allocated.select(*cols).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b
