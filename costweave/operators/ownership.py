"""Which project owned a resource, and for how long."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costweave.functions.money import money_sum
from costweave.functions.timefmt import month_index
from costweave.operators.trace import RESOURCE_KEY, first_project

RESOURCE = ["payer_account_id", "resource_id"]


def resource_project_history(traced: DataFrame) -> DataFrame:
    """Spans of consecutive months in which a payer's bills hold a resource with the same project.

    A resource's project in a bill is its first one by line, or NULL. A span
    ends where the project changes or a month lacks the resource. The bill is
    first reduced to one row per resource and month, so a resource with a large
    share of the lines is as light as any other.
    """
    months = (traced.where(F.col("resource_id").isNotNull()).groupBy(*RESOURCE_KEY)
              .agg(first_project(F.col("project"), F.col("line_seq")).alias("project"), money_sum(F.col("unblended_cost")).alias("cost"),
                   F.count("*").alias("lines")))
    by_month = Window.partitionBy(*RESOURCE).orderBy("bill_month")
    at = month_index(F.col("bill_month"))
    follows = (at == F.lag(at).over(by_month) + 1) & F.col("project").eqNullSafe(F.lag("project").over(by_month))
    starts = months.withColumn("starts", F.when(follows, 0).otherwise(1))
    spans = starts.withColumn("span", F.sum("starts").over(by_month))
    return spans.groupBy(*RESOURCE, "span").agg(
        F.min("bill_month").alias("from_month"), F.max("bill_month").alias("to_month"), F.first("project").alias("project"),
        F.sum("cost").cast("double").alias("unblended_cost"), F.sum("lines").alias("line_count")).drop("span")
