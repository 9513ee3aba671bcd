"""Jobs for the monthly cost review: is the bill complete, who owns what, and what can be saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.operators import fleet, ownership, reconcile, reservations
from costweave.plans.inputs import BillStages


def reservation_demand(spark: SparkSession, base: str) -> DataFrame:
    """Hours in which one more, two more and further reservations would have been used, to decide what to buy."""
    return reservations.reservation_demand(BillStages(spark, base).normalized)


def bill_total_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Every stated total against the charges it stands for, to find incomplete bills."""
    stages = BillStages(spark, base)
    return reconcile.bill_total_reconciliation(stages.items, stages.current_files)


def resource_project_history(spark: SparkSession, base: str) -> DataFrame:
    """Which project owned each resource from which month to which, to settle who pays."""
    return ownership.resource_project_history(BillStages(spark, base).traced)


def idle_spend_report(spark: SparkSession, base: str, month: str | None = None) -> DataFrame:
    """What idle volumes, addresses and balancers cost in ``month`` (the latest billed one by default), so that they can go."""
    stages = BillStages(spark, base)
    month = month or stages.normalized.agg(F.max("bill_month")).first()[0]
    idle = fleet.idle_resources(*(stages.table(name) for name in ("ebs_volumes", "elastic_ips", "load_balancers", "ec2_reservations")))
    return fleet.idle_spend(idle, stages.traced.where(F.col("bill_month") == month))
