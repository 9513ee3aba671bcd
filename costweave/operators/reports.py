"""Cost reports over the allocated bill and its intermediate stages.

All reports aggregate first (partial aggregation per task, so a hot
resource or account does not overload one task) and join only the small
aggregated results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costweave.functions.money import exact_sum, money_sum
from costweave.functions.text import null_if_na, strip_space
from costweave.functions.timefmt import add_months_key, hours_between, month_start

BILL_KEY = ["payer_account_id", "bill_month"]


def cost_by_division_month(allocated: DataFrame) -> DataFrame:
    """Fully loaded cost per cost division and month, over all payers."""
    return allocated.groupBy("bill_month", "cost_division").agg(
        exact_sum(F.col("total_cost")).alias("total_cost"),
        exact_sum(F.col("adjusted_cost")).alias("adjusted_cost"),
        exact_sum(F.col("unblended_cost")).alias("unblended_cost"),
        F.count(F.lit(1)).alias("line_count"),
    )


def cost_by_project_month(allocated: DataFrame) -> DataFrame:
    """Fully loaded cost per project and month, with the project's group and division.

    Lines are added up per resource first. That table has only numbers besides
    its keys, so tasks hash their lines instead of sorting them all.
    """
    costs = ["total_cost", "adjusted_cost", "unblended_cost"]
    by_resource = allocated.groupBy("bill_month", "project", "project_group", "cost_division", "resource_id").agg(
        *[money_sum(F.col(c)).alias(c) for c in costs], F.count(F.lit(1)).alias("line_count"))
    return by_resource.groupBy("bill_month", "project").agg(
        F.max("project_group").alias("project_group"),
        F.max("cost_division").alias("cost_division"),
        *[F.sum(c).cast("double").alias(c) for c in costs],
        F.sum("line_count").alias("line_count"),
        F.countDistinct("resource_id").alias("resource_count"),
    )


def untagged_spend_by_resource(allocated: DataFrame, overrides: DataFrame) -> DataFrame:
    """Per month, account and resource: cost of lines that stay untagged after repair."""
    spend = (allocated.where(F.col("project").isNull())
             .groupBy("bill_month", "linked_account_id", "resource_id").agg(
                 exact_sum(F.col("adjusted_cost")).alias("untagged_cost"),
                 exact_sum(F.col("unblended_cost")).alias("unblended_cost"),
                 F.count(F.lit(1)).alias("line_count")))
    listed = (overrides.where(F.col("resource_id").isNotNull()).select("resource_id").distinct()
              .withColumn("has_override", F.lit(True)))
    return (spend.join(listed, "resource_id", "left")
            .select("bill_month", "linked_account_id", "resource_id", "untagged_cost", "unblended_cost",
                    "line_count", F.coalesce("has_override", F.lit(False)).alias("has_override")))


def unmapped_project_spend(allocated: DataFrame, cost_tags: DataFrame) -> DataFrame:
    """Per month, cost of projects the cost-tag list does not map, with a likely intended key."""
    keys = cost_tags.where(F.col("project").isNotNull()).select("project").distinct()
    spend = (allocated.where(F.col("project").isNotNull())
             .join(keys, "project", "left_anti")
             .groupBy("bill_month", "project").agg(
                 exact_sum(F.col("total_cost")).alias("total_cost"),
                 exact_sum(F.col("unblended_cost")).alias("unblended_cost"),
                 F.count(F.lit(1)).alias("line_count")))
    folded = (keys.select(F.lower(strip_space(F.col("project"))).alias("fold"), F.col("project").alias("key"))
              .groupBy("fold").agg(F.min("key").alias("closest_key")))
    return (spend.withColumn("fold", F.lower(strip_space(F.col("project"))))
            .join(folded, "fold", "left")
            .select("bill_month", "project", "total_cost", "unblended_cost", "line_count", "closest_key"))


def tag_coverage_by_account(traced_with_raw: DataFrame) -> DataFrame:
    """Per month and linked account: cost carrying a project before and after repair.

    Expects the traced bill with the normalised project kept as ``raw_project``.
    """
    cost = F.col("unblended_cost")
    agg = traced_with_raw.groupBy("bill_month", "linked_account_id").agg(
        exact_sum(cost).alias("unblended_cost"),
        exact_sum(F.when(F.col("raw_project").isNotNull(), cost)).alias("raw_tagged_cost"),
        exact_sum(F.when(F.col("project").isNotNull(), cost)).alias("traced_tagged_cost"))
    total = F.col("unblended_cost")
    return agg.select(
        "*",
        F.when(total != 0, F.col("raw_tagged_cost") / total).alias("raw_share"),
        F.when(total != 0, F.col("traced_tagged_cost") / total).alias("traced_share"))


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, buckets: int = 64,
                    bucket_key: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with their 1-based ``rank``.

    Two rounds keep every window small: the top ``k`` of each hash bucket of a
    group first, then the top ``k`` of the group over at most ``k`` x
    ``buckets`` survivors. A group with millions of members never lands in
    one task whole.
    """
    if bucket_key is not None:
        local = Window.partitionBy(*group, "_bucket").orderBy(*order)
        df = (df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(bucket_key)), F.lit(buckets)))
              .withColumn("_local_rank", F.row_number().over(local))
              .where(F.col("_local_rank") <= k).drop("_bucket", "_local_rank"))
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= k)


def top_resources_by_cost(allocated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` costliest resources of each month by adjusted cost (ties by resource id)."""
    per_resource = (allocated.where(F.col("resource_id").isNotNull())
                    .groupBy("bill_month", "resource_id")
                    .agg(exact_sum(F.col("adjusted_cost")).alias("cost"), F.max("project").alias("project")))
    order = [F.col("cost").desc_nulls_last(), F.col("resource_id").asc()]
    top = top_k_per_group(per_resource, ["bill_month"], order, k, bucket_key="resource_id")
    return top.select("bill_month", "rank", "resource_id", "cost", "project")


def approx_distinct_resources(traced: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct resources per month and project (HyperLogLog++, ~1% error)."""
    return traced.groupBy("bill_month", "project").agg(
        F.approx_count_distinct("resource_id", rsd).alias("resources"))


def cost_quantiles(allocated: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line cost per platform and type."""
    rows = allocated.where(F.col("resource_id").isNotNull() & F.col("unblended_cost").isNotNull())
    q = F.percentile_approx("unblended_cost", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("platform", "instance_type")
            .agg(F.count(F.lit(1)).alias("line_count"), q.alias("q"))
            .select("platform", "instance_type", "line_count",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def heavy_hitter_resources(normalized: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Resources that take at least ``threshold`` of a month's unblended cost.

    Exact: per (month, resource) sums are partial aggregates, month totals are
    one row per month, and the share test runs on the aggregated rows.
    """
    per_resource = (normalized.where(F.col("resource_id").isNotNull())
                    .groupBy("bill_month", "resource_id")
                    .agg(exact_sum(F.col("unblended_cost")).alias("cost")))
    totals = normalized.groupBy("bill_month").agg(exact_sum(F.col("unblended_cost")).alias("month_cost"))
    return (per_resource.join(totals, "bill_month")
            .where(F.col("cost") >= F.lit(threshold) * F.col("month_cost"))
            .select("bill_month", "resource_id", "cost"))


def pool_effective_rates(pools: DataFrame) -> DataFrame:
    """Per pool with non-NULL keys: cost, fee cost, usage and the effective rate per usage unit."""
    keyed = pools.where(F.col("product_name").isNotNull() & F.col("platform").isNotNull()
                        & F.col("instance_series").isNotNull())
    rate = F.when(F.col("pool_usage").isNotNull() & (F.col("pool_usage") != 0),
                  F.col("pool_cost") / F.col("pool_usage"))
    return keyed.select("payer_account_id", "bill_month", "product_name", "platform", "instance_series",
                        "pool_cost", "fee_cost", "pool_usage", rate.alias("effective_rate"),
                        "usage_rows", "fee_rows")


def daily_cost_by_account(normalized: DataFrame) -> DataFrame:
    """Billed cost per day of usage and linked account."""
    return (normalized.where(F.col("usage_start").isNotNull())
            .groupBy(F.to_date("usage_start").alias("usage_date"), "linked_account_id").agg(
                exact_sum(F.col("unblended_cost")).alias("unblended_cost"),
                exact_sum(F.col("blended_cost")).alias("blended_cost"),
                F.count(F.lit(1)).alias("line_count")))


def cost_anomalies(daily: DataFrame, lookback_days: int = 14, min_history: int = 7,
                   threshold: float = 3.0) -> DataFrame:
    """Days where an account's cost is ``threshold`` standard deviations off its recent level.

    The level is the mean and population deviation over the previous
    ``lookback_days`` calendar days that have cost; a day needs at least
    ``min_history`` earlier days. The window is per account on the daily
    table, which has one row per account and day.
    """
    day = F.datediff("usage_date", F.lit("1970-01-01").cast("date"))
    by_account = Window.partitionBy("linked_account_id").orderBy("d")
    recent = by_account.rangeBetween(-lookback_days, -1)
    earlier = by_account.rowsBetween(Window.unboundedPreceding, -1)
    stats = (daily.withColumn("d", day).select(
        "usage_date", "linked_account_id", F.col("unblended_cost").alias("cost"),
        F.avg("unblended_cost").over(recent).alias("mean"),
        F.stddev_pop("unblended_cost").over(recent).alias("sd"),
        F.count(F.lit(1)).over(earlier).alias("history")))
    z = F.when(F.col("sd") != 0, (F.col("cost") - F.col("mean")) / F.col("sd"))
    return (stats.where(F.col("history") >= min_history).withColumn("z", z)
            .where(F.abs(F.col("z")) >= threshold)
            .select("usage_date", "linked_account_id", "cost", "mean", "sd", "z"))


def month_over_month_change(history: DataFrame) -> DataFrame:
    """Each project's fully loaded cost per month against the previous calendar month."""
    monthly = history.groupBy("project", "bill_month").agg(exact_sum(F.col("total_cost")).alias("cost"))
    prev = monthly.select(F.col("project").alias("p_project"),
                          add_months_key(F.col("bill_month"), 1).alias("p_month"),
                          F.col("cost").alias("prev_cost"))
    joined = monthly.join(prev, F.col("project").eqNullSafe(F.col("p_project"))
                          & (F.col("bill_month") == F.col("p_month")), "left")
    change = F.col("cost") - F.col("prev_cost")
    return joined.select("project", "bill_month", "cost", "prev_cost", change.alias("change"),
                         F.when(F.col("prev_cost") != 0, change / F.col("prev_cost")).alias("change_ratio"))


def projected_month_cost(allocated: DataFrame, periods: DataFrame, open_bills: DataFrame) -> DataFrame:
    """Month-end cost per project of open bills, projected from cost so far and hours elapsed.

    ``open_bills`` lists (payer, month) pairs whose current delivery is estimated.
    """
    cost = (allocated.join(open_bills.select(*BILL_KEY), BILL_KEY, "left_semi")
            .groupBy(*BILL_KEY, "project").agg(exact_sum(F.col("total_cost")).alias("cost_to_date")))
    start = month_start(F.col("bill_month")).cast("timestamp_ntz")
    end = F.add_months(month_start(F.col("bill_month")), 1).cast("timestamp_ntz")
    per_bill = periods.select(
        *BILL_KEY,
        hours_between(start, F.col("bill_stop")).alias("elapsed_hours"),
        hours_between(start, end).alias("month_hours"))
    out = cost.join(per_bill, BILL_KEY, "left")
    projected = F.when(F.col("elapsed_hours") > 0,
                       F.col("cost_to_date") * F.col("month_hours") / F.col("elapsed_hours"))
    return out.select(*BILL_KEY, "project", "cost_to_date", "elapsed_hours", "month_hours",
                      projected.alias("projected_cost"))


def estimate_vs_final_delta(versions: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per bill with both versions and project: estimated against final allocated cost.

    ``pairs`` has one row per bill with ``estimated_file_id`` and ``final_file_id``.
    """
    est = (versions.join(pairs.select(F.col("estimated_file_id").alias("file_id")), "file_id", "left_semi")
           .groupBy(*BILL_KEY, "project").agg(exact_sum(F.col("total_cost")).alias("estimated_cost")))
    fin = (versions.join(pairs.select(F.col("final_file_id").alias("file_id")), "file_id", "left_semi")
           .groupBy(*BILL_KEY, "project").agg(exact_sum(F.col("total_cost")).alias("final_cost")))
    e, f = est.alias("e"), fin.alias("f")
    cond = ((F.col("e.payer_account_id") == F.col("f.payer_account_id"))
            & (F.col("e.bill_month") == F.col("f.bill_month"))
            & F.col("e.project").eqNullSafe(F.col("f.project")))
    joined = e.join(f, cond, "full")
    est_cost = F.coalesce(F.col("e.estimated_cost"), F.lit(0.0))
    fin_cost = F.coalesce(F.col("f.final_cost"), F.lit(0.0))
    return joined.select(
        F.coalesce("e.payer_account_id", "f.payer_account_id").alias("payer_account_id"),
        F.coalesce("e.bill_month", "f.bill_month").alias("bill_month"),
        F.when(F.col("e.payer_account_id").isNotNull(), F.col("e.project")).otherwise(F.col("f.project")).alias("project"),
        est_cost.alias("estimated_cost"), fin_cost.alias("final_cost"), (fin_cost - est_cost).alias("delta"))


def distinct_projects(traced: DataFrame) -> DataFrame:
    """Distinct non-NULL repaired projects of each bill."""
    return traced.where(F.col("project").isNotNull()).select(*BILL_KEY, "project").distinct()


def month_cost_tags(projects: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Each bill's projects with their group and division (NULL when unmapped)."""
    return projects.join(tag_map, "project", "left").select(*BILL_KEY, "project", "project_group", "cost_division")


def union_cost_tags(bills: DataFrame, month_tags: DataFrame, cost_tags: DataFrame) -> DataFrame:
    """Per bill of ``bills``, tagged or not: its monthly project map, then every cost-tag row, duplicates kept."""
    bills = bills.select(*BILL_KEY).distinct()
    master = cost_tags.select("project", "project_group", "cost_division")
    monthly = month_tags.select(*BILL_KEY, F.lit("month").alias("source"), "project", "project_group",
                                "cost_division")
    # Every bill gets every master row by definition; both sides are bounded
    # dimensions (bills by delivered files, tags by the hand-kept list).
    stacked = bills.crossJoin(F.broadcast(master))
    return monthly.unionByName(stacked.select(*BILL_KEY, F.lit("master").alias("source"), "project",
                                              "project_group", "cost_division"))


def cleaned_cost_tags(cost_tags: DataFrame) -> DataFrame:
    """The cost-tag list with NA-token cells as NULL."""
    return cost_tags.select(*[null_if_na(F.col(c)).alias(c) for c in
                              ["project", "project_group", "cost_division"]], "line_no")
