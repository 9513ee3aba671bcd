"""Bill jobs: each takes a session and the folder of input tables and returns a DataFrame.

These are the entry points a scheduler or notebook calls. They only wire the
operators together; the logic lives in ``costweave.operators``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.functions import classify as C
from costweave.functions.text import clean_tag
from costweave.functions.timefmt import epoch_seconds
from costweave.operators import allocate as A
from costweave.operators import ingest, reports, trace
from costweave.plans.inputs import BillStages, line_keys
from costweave.schemas import DEFAULT_PROJECT, NORMALIZED_COLUMNS, USER_TAGS
from costweave.session import scratch_path, stash


# --- ingest -----------------------------------------------------------------

def normalize_bills(spark: SparkSession, base: str) -> DataFrame:
    """Normalise every current delivery and store it partitioned by bill month."""
    stages = BillStages(spark, base)
    out = scratch_path(spark, "normalized")
    ingest.write_by_month(stages.normalized, out)
    stored = spark.read.schema(stages.normalized.schema).parquet(out)
    return stored.select(*NORMALIZED_COLUMNS)


def filter_record_types(spark: SparkSession, base: str) -> DataFrame:
    """Charge lines of each current delivery with their order key."""
    stages = BillStages(spark, base)
    lines = stages.items.join(stages.current_files.select("file_id"), "file_id", "left_semi")
    return ingest.filter_record_types(lines).select("file_id", "line_no", "record_type", "line_seq")


def align_tag_columns(spark: SparkSession, base: str) -> DataFrame:
    """All user tag columns on every raw line, as the file header declares them."""
    stages = BillStages(spark, base)
    lines = ingest.with_headers(stages.items, stages.files)
    return ingest.align_tag_columns(lines).select("file_id", "line_no", *[c for _, c in USER_TAGS])


def normalize_project_tag(spark: SparkSession, base: str) -> DataFrame:
    """The cleaned project tag of every raw line."""
    items = BillStages(spark, base).items
    return items.select("file_id", "line_no", clean_tag(F.col("user_project")).alias("project"))


def usage_epochs(spark: SparkSession, base: str, zone: str = "UTC") -> DataFrame:
    """Usage start and end of every raw line as epoch seconds."""
    items = BillStages(spark, base).items
    return items.select("file_id", "line_no",
                        epoch_seconds(F.col("usage_start_date"), zone).alias("start_epoch"),
                        epoch_seconds(F.col("usage_end_date"), zone).alias("end_epoch"))


def record_hash(spark: SparkSession, base: str) -> DataFrame:
    """First 8 hex digits of the SHA-512 of each raw line's record id (not a key)."""
    items = BillStages(spark, base).items
    return items.select("file_id", "line_no", F.substring(F.sha2(F.col("record_id"), 512), 1, 8).alias("record_hash"))


def month_keys(spark: SparkSession, base: str) -> DataFrame:
    """Each bill month with its previous and next month keys."""
    from costweave.functions.timefmt import add_months_key
    months = BillStages(spark, base).files.select("bill_month").where(F.col("bill_month").isNotNull()).distinct()
    return months.select("bill_month", add_months_key(F.col("bill_month"), -1).alias("prev_month"),
                         add_months_key(F.col("bill_month"), 1).alias("next_month"))


# --- tag repair -----------------------------------------------------------------

def trace_projects(spark: SparkSession, base: str) -> DataFrame:
    """The normalised bill with missing projects repaired, stored per bill month."""
    stages = BillStages(spark, base)
    out = scratch_path(spark, "traced")
    ingest.write_by_month(stages.traced, out)
    return spark.read.schema(stages.traced.schema).parquet(out).select(*NORMALIZED_COLUMNS)


def trace_within_month(spark: SparkSession, base: str) -> DataFrame:
    """Projects after filling from the resource's first tag in the same bill."""
    stages = BillStages(spark, base)
    filled = trace.trace_projects(stages.normalized, None, upto=trace.WITHIN_MONTH)
    return line_keys(filled, "project")


def trace_from_overrides(spark: SparkSession, base: str) -> DataFrame:
    """Projects after the same-bill fill and the override list."""
    stages = BillStages(spark, base)
    filled = trace.trace_projects(stages.normalized, stages.overrides, upto=trace.FROM_OVERRIDES)
    return line_keys(filled, "project")


def trace_from_next_month(spark: SparkSession, base: str) -> DataFrame:
    """Projects after all repair rules, including tags carried back from later bills."""
    return line_keys(BillStages(spark, base).traced, "project")


def tag_monitoring_usage(spark: SparkSession, base: str) -> DataFrame:
    """Projects after charging monitoring lines to their instance's project."""
    return line_keys(BillStages(spark, base).monitored, "project")


def force_product_project(spark: SparkSession, base: str, product: str = "Amazon DynamoDB",
                          project: str = DEFAULT_PROJECT) -> DataFrame:
    """Every line of one product charged to a fixed project."""
    bill = BillStages(spark, base).normalized
    return bill.select("file_id", "line_no",
                       F.when(F.col("product_name") == product, F.lit(project))
                       .otherwise(F.col("project")).alias("project"))


# --- hierarchy --------------------------------------------------------------------

def distinct_projects(spark: SparkSession, base: str) -> DataFrame:
    """Distinct repaired projects of each bill."""
    return reports.distinct_projects(BillStages(spark, base).traced)


def month_cost_tags(spark: SparkSession, base: str) -> DataFrame:
    """Each bill's project map, stored per bill month."""
    stages = BillStages(spark, base)
    tags = reports.month_cost_tags(reports.distinct_projects(stages.traced), A.cost_tag_map(stages.cost_tags))
    out = scratch_path(spark, "month_cost_tags")
    tags.write.mode("overwrite").partitionBy("bill_month").parquet(out)
    return spark.read.schema(tags.schema).parquet(out).select(*tags.columns)


def join_cost_tags(spark: SparkSession, base: str) -> DataFrame:
    """Project group and cost division of every line."""
    stages = BillStages(spark, base)
    return line_keys(A.join_cost_tags(stages.monitored, stages.cost_tags),
                     "project", "project_group", "cost_division")


def union_cost_tags(spark: SparkSession, base: str) -> DataFrame:
    """Each bill's monthly project map stacked on the master list."""
    stages = BillStages(spark, base)
    monthly = reports.month_cost_tags(reports.distinct_projects(stages.traced), A.cost_tag_map(stages.cost_tags))
    return reports.union_cost_tags(stages.normalized, monthly, stages.cost_tags)


# --- classification -------------------------------------------------------------

def _classified_normalized(spark: SparkSession, base: str) -> DataFrame:
    stages = BillStages(spark, base)
    return A.apply_classification(stages.normalized, stages.classes)


def classify_platform(spark: SparkSession, base: str) -> DataFrame:
    """Platform of every line, before special-line labels."""
    bill = BillStages(spark, base).normalized
    return bill.select("file_id", "line_no", C.platform(F.col("product_name"), F.col("usage_type"),
                                                        F.col("item_description")).alias("platform"))


def classify_instance_type(spark: SparkSession, base: str) -> DataFrame:
    """Instance type of every line, before special-line labels."""
    bill = BillStages(spark, base).normalized
    return bill.select("file_id", "line_no", C.instance_type(F.col("product_name"), F.col("usage_type"),
                                                             F.col("item_description")).alias("instance_type"))


def _unlabelled(spark: SparkSession, base: str) -> DataFrame:
    bill = BillStages(spark, base).normalized
    itype = C.instance_type(F.col("product_name"), F.col("usage_type"), F.col("item_description"))
    return bill.select("file_id", "line_no", itype.alias("instance_type")).select(
        "file_id", "line_no", C.instance_series(F.col("instance_type")).alias("instance_series"),
        C.instance_size(F.col("instance_type")).alias("instance_size"))


def split_instance_type(spark: SparkSession, base: str) -> DataFrame:
    """Series and size of every line's instance type."""
    return _unlabelled(spark, base)


def instance_scale(spark: SparkSession, base: str) -> DataFrame:
    """Capacity factor of every line's instance size."""
    return _unlabelled(spark, base).select("file_id", "line_no",
                                           C.instance_scale(F.col("instance_size")).alias("instance_scale"))


def label_special_items(spark: SparkSession, base: str) -> DataFrame:
    """Classification with tax, support and rounding lines relabelled."""
    return line_keys(_classified_normalized(spark, base), "product_name", "usage_type", "platform",
                     "instance_type", "instance_series", "instance_size", "instance_scale")


def normalized_usage(spark: SparkSession, base: str) -> DataFrame:
    """Usage quantity in normalised capacity units."""
    return line_keys(_classified_normalized(spark, base), "instance_usage")


def bill_period(spark: SparkSession, base: str) -> DataFrame:
    """Start, stop, terminate, cycle and hours left of each bill."""
    lines = _classified_normalized(spark, base).withColumn("adjusted_cost", F.lit(None).cast("double"))
    return A.bill_period(A.bill_figures(lines))


def stamp_bill_period(spark: SparkSession, base: str) -> DataFrame:
    """Bill period values on every line."""
    lines = _classified_normalized(spark, base).withColumn("adjusted_cost", F.lit(None).cast("double"))
    stamped = A.stamp_bill_period(lines, A.bill_period(A.bill_figures(lines)))
    return line_keys(stamped, "bill_start", "bill_stop", "bill_terminate", "bill_cycle")


def estimated_months(spark: SparkSession, base: str) -> DataFrame:
    """Whether each delivery is an estimate."""
    return BillStages(spark, base).estimated_flags.select("file_id", "payer_account_id", "bill_month",
                                                          "is_estimated")


# --- allocation ---------------------------------------------------------------------

def amortize_costs(spark: SparkSession, base: str) -> DataFrame:
    """Adjusted cost of every line after pooling."""
    return line_keys(BillStages(spark, base).amortized, "adjusted_cost")


def untagged_rate(spark: SparkSession, base: str) -> DataFrame:
    """Gross-up factor of each bill."""
    return A.untagged_rate(BillStages(spark, base).figures)


def spread_untagged_costs(spark: SparkSession, base: str) -> DataFrame:
    """Total cost of every line after the untagged spread."""
    return line_keys(BillStages(spark, base).allocated, "total_cost")


def allocate_costs(spark: SparkSession, base: str) -> DataFrame:
    """The fully allocated bill of every current delivery, stored partitioned by bill month."""
    return stash(BillStages(spark, base).allocated, "allocated_bill", ["bill_month"])


def pool_effective_rates(spark: SparkSession, base: str) -> DataFrame:
    """Effective blended rate per normalised usage unit of each cost pool."""
    return reports.pool_effective_rates(A.pool_stats_from_splits(BillStages(spark, base).splits))


# --- reports ------------------------------------------------------------------------

def cost_by_division_month(spark: SparkSession, base: str) -> DataFrame:
    """Fully loaded cost per cost division and month."""
    return reports.cost_by_division_month(BillStages(spark, base).allocated)


def cost_by_project_month(spark: SparkSession, base: str) -> DataFrame:
    """Fully loaded cost per project and month."""
    return reports.cost_by_project_month(BillStages(spark, base).allocated)


def untagged_spend_by_resource(spark: SparkSession, base: str) -> DataFrame:
    """Resources left untagged after repair, with the cost they leave unassigned."""
    stages = BillStages(spark, base)
    return reports.untagged_spend_by_resource(stages.allocated, stages.overrides)


def unmapped_project_spend(spark: SparkSession, base: str) -> DataFrame:
    """Cost of projects the cost-tag list does not map."""
    stages = BillStages(spark, base)
    return reports.unmapped_project_spend(stages.allocated, stages.cost_tags)


def tag_coverage_by_account(spark: SparkSession, base: str) -> DataFrame:
    """Cost carrying a project before and after repair, per account and month."""
    stages = BillStages(spark, base)
    with_raw = stages.normalized.withColumn("raw_project", F.col("project"))
    return reports.tag_coverage_by_account(trace.apply_fill(with_raw, stages.repair_table))


def top_resources_by_cost(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k costliest resources of each month."""
    return reports.top_resources_by_cost(BillStages(spark, base).allocated, k)


def approx_distinct_resources(spark: SparkSession, base: str) -> DataFrame:
    """Approximate distinct resources per project and month."""
    return reports.approx_distinct_resources(BillStages(spark, base).traced)


def cost_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate quantiles of line cost per platform and instance type."""
    return reports.cost_quantiles(BillStages(spark, base).allocated)


def heavy_hitter_resources(spark: SparkSession, base: str) -> DataFrame:
    """Resources taking at least one percent of a month's cost."""
    return reports.heavy_hitter_resources(BillStages(spark, base).normalized)


def daily_cost_by_account(spark: SparkSession, base: str) -> DataFrame:
    """Daily billed cost per linked account."""
    return reports.daily_cost_by_account(BillStages(spark, base).normalized)


def cost_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Days where an account's cost departs sharply from its recent level."""
    return reports.cost_anomalies(reports.daily_cost_by_account(BillStages(spark, base).normalized))


def projected_month_cost(spark: SparkSession, base: str) -> DataFrame:
    """Projected month-end cost per project of bills still estimated."""
    stages = BillStages(spark, base)
    return reports.projected_month_cost(stages.allocated, A.bill_period(stages.figures), _open_bills(stages))


def _open_bills(stages: BillStages) -> DataFrame:
    """Payer and month of the current bills that are still estimated."""
    return (stages.estimated_flags.join(stages.current_files.select("file_id"), "file_id", "left_semi")
            .where(F.col("is_estimated")).select("payer_account_id", "bill_month"))


def null_rate_extract(spark: SparkSession, base: str) -> DataFrame:
    """Legacy extract: line items of every current bill with the bill's untagged rate, also written as CSV files."""
    from costweave.operators.legacy import export_extract
    extract = stash(_null_rate_lines(spark, base), "null_rate_lines")
    export_extract(extract, scratch_path(spark, "legacy_extract"))
    return extract


def _null_rate_lines(spark: SparkSession, base: str) -> DataFrame:
    from costweave.operators.legacy import null_rate_lines
    stages = BillStages(spark, base)
    return null_rate_lines(stages.items, stages.current_files)


def current_bill(spark: SparkSession, base: str) -> DataFrame:
    """The legacy extract's lines of the newest bill month."""
    from costweave.operators.legacy import newest_month
    return newest_month(_null_rate_lines(spark, base))


def bill_line_checks(spark: SparkSession, base: str) -> DataFrame:
    """Failed validation checks of every delivered line; the failed lines are also written to a quarantine table."""
    from costweave.operators.checks import line_checks, write_quarantine
    stages = BillStages(spark, base)
    failed = stash(line_checks(stages.items, stages.files), "failed_checks")
    write_quarantine(failed, stages.items, scratch_path(spark, "quarantine"))
    return failed


# --- predictive reports -----------------------------------------------------------------

def cost_forecast(spark: SparkSession, base: str) -> DataFrame:
    """Next month's fully loaded cost per project from its monthly trend."""
    from costweave.operators.insights import cost_forecast as forecast
    stages = BillStages(spark, base)
    return forecast(stages.allocated, _open_bills(stages))


def learned_cost_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Unusual daily spend per account and product against a weekday-seasonal baseline."""
    from costweave.operators.insights import learned_cost_anomalies as anomalies
    return anomalies(BillStages(spark, base).normalized)


def suggest_untagged_projects(spark: SparkSession, base: str) -> DataFrame:
    """A likely project for each resource left untagged after repair."""
    from costweave.operators.insights import suggest_untagged_projects as suggest
    return suggest(BillStages(spark, base).traced)
