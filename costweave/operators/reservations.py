"""How much further reservations of an instance type would have been used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costweave.functions import classify as C

EC2_PRODUCT = "Amazon Elastic Compute Cloud"
RUNNING_USAGE = "BoxUsage"
GROUP = ["usage_month", "payer_account_id", "usage_type", "platform"]


def uncovered_usage(bill: DataFrame) -> DataFrame:
    """Instances that ran without a reservation, once per hour: the group's columns, ``hour`` and ``resource_id``."""
    lines = bill.where((F.col("product_name") == EC2_PRODUCT) & F.contains("usage_type", F.lit(RUNNING_USAGE))
                       & (F.col("reserved_instance") == "N") & F.col("resource_id").isNotNull() & F.col("usage_start").isNotNull())
    platform = C.platform(F.col("product_name"), F.col("usage_type"), F.col("item_description"))
    return lines.select(F.date_format("usage_start", "yyyy-MM").alias("usage_month"), "payer_account_id", "usage_type",
                        platform.alias("platform"), F.date_trunc("hour", "usage_start").alias("hour"), "resource_id").distinct()


def reservation_demand(bill: DataFrame) -> DataFrame:
    """Per month, payer, usage type and platform: the hours in which an ``nth`` further reservation would have been used.

    The hours of a month are first counted by how many instances ran in them.
    Those counts, at most one per hour of the month, are added up from the
    busiest down, so the number of instances never multiplies the rows before the result.
    """
    running = uncovered_usage(bill).groupBy(*GROUP, "hour").agg(F.count("*").alias("n"))
    levels = running.groupBy(*GROUP, "n").agg(F.count("*").alias("hours"))
    month = Window.partitionBy(*GROUP).orderBy(F.desc("n"))
    curve = levels.select(*GROUP, "n", F.sum("hours").over(month.rowsBetween(Window.unboundedPreceding, 0)).alias("hours_used"),
                          F.coalesce(F.lead("n").over(month), F.lit(0)).alias("below"))
    in_month = F.day(F.last_day(F.to_date(F.concat("usage_month", F.lit("-01"))))) * 24
    return curve.select(*GROUP, F.explode(F.sequence((F.col("below") + 1).cast("int"), F.col("n").cast("int"))).alias("nth"), "hours_used",
                        (F.col("hours_used") / in_month).alias("utilisation"))
