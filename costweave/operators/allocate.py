"""Classify bill lines and allocate their cost.

Allocation works per bill (payer and month), all bills in one plan:

* ``classify`` derives platform, instance type, series, size and capacity
  scale from product, usage type and description (column expressions only);
* ``amortize_costs`` pools each bill's cost by product, platform and series
  and re-spreads it over the pool's usage lines by normalised usage, so
  reservation fees land on the instances that used the reservation;
* ``spread_untagged_costs`` grosses up tagged lines so the bill's untagged
  cost is carried by its tagged projects;
* ``stamp_bill_period`` copies the bill's period onto its lines.

Per-pool and per-bill figures are small aggregates joined back to the lines;
their size is bounded by the number of pools and bills, not lines, so the
planner broadcasts them once their real size is known instead of shuffling
the bill again. Window functions partitioned by month are avoided on purpose:
they would put a whole month into one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.functions import classify as C
from costweave.functions.money import MONEY_DECIMAL, exact_sum, exact_sum_or_zero, usage_sums, usage_total
from costweave.functions.text import null_if_na
from costweave.functions.timefmt import hours_between
from costweave.schemas import ALLOCATED_COLUMNS

BILL_KEY = ["payer_account_id", "bill_month"]
POOL_KEY = ["payer_account_id", "bill_month", "product_name", "platform", "instance_series"]


def classify(bill: DataFrame, labels=None, scales=None) -> DataFrame:
    """Add platform, instance type/series/size/scale and normalised usage; relabel special lines.

    Tax, support and rounding lines (found by exact description) get their
    label as platform, type, usage type, series and size, and scale 1; a tax
    line also gets the label as product name.
    """
    labels = C.SPECIAL_LABELS if labels is None else labels
    product, usage, desc = F.col("product_name"), F.col("usage_type"), F.col("item_description")
    itype = C.instance_type(product, usage, desc)
    out = bill.withColumns({
        "platform": C.platform(product, usage, desc),
        "instance_type": itype,
    }).withColumns({
        "instance_series": C.instance_series(F.col("instance_type")),
        "instance_size": C.instance_size(F.col("instance_type")),
    }).withColumn("instance_scale", C.instance_scale(F.col("instance_size"), scales))
    label = C.special_label(desc, labels)
    vat = [m for m, lab in labels.items() if lab == "VAT"]
    relabel = {c: F.coalesce(label, F.col(c)) for c in
               ["platform", "instance_type", "usage_type", "instance_series", "instance_size"]}
    relabel["instance_scale"] = F.when(label.isNotNull(), F.lit(1)).otherwise(F.col("instance_scale"))
    if vat:
        relabel["product_name"] = F.when(desc.isin(*vat), F.lit("VAT")).otherwise(product)
    out = out.withColumns(relabel)
    return out.withColumn("instance_usage", F.col("usage_quantity") * F.col("instance_scale"))


CLASS_KEY = ["product_name", "usage_type", "item_description"]
CLASS_OUTPUT = ["product_name", "usage_type", "platform", "instance_type", "instance_series", "instance_size",
                "instance_scale"]
# Stand-in for NULL in join keys: bill text never contains the NUL character.
NULL_KEY = "\u0000"


def _key_cols(prefix: str = "") -> list:
    return [F.coalesce(F.col(c), F.lit(NULL_KEY)).alias(f"{prefix}{c}") for c in CLASS_KEY]


def classification_table(lines: DataFrame, labels=None, scales=None) -> DataFrame:
    """Classification of each distinct (product, usage type, description) of ``lines``.

    The distinct keys come from the provider's price catalogue, so the table
    stays small however many lines there are; it is built with a partial
    aggregation and classified with the same expressions as ``classify``.
    """
    keys = (lines.select(*CLASS_KEY).distinct().withColumn("usage_quantity", F.lit(None).cast("double"))
            .select("*", *_key_cols("k_")))
    classified = classify(keys, labels, scales)
    return classified.select(*[f"k_{c}" for c in CLASS_KEY], *[F.col(c).alias(f"c_{c}") for c in CLASS_OUTPUT])


def apply_classification(lines: DataFrame, table: DataFrame) -> DataFrame:
    """Attach a ``classification_table`` to lines by their (product, usage type, description).

    Gives the same columns as ``classify``. The table is a stored, measured
    dimension: the planner broadcasts it while it is small and falls back to
    a shuffle join otherwise.
    """
    keyed = lines.select("*", *_key_cols("k_"))
    joined = keyed.join(table, [f"k_{c}" for c in CLASS_KEY], "left")
    replaced = {c: F.col(f"c_{c}") for c in CLASS_OUTPUT}
    out = joined.withColumns(replaced).drop(*[f"k_{c}" for c in CLASS_KEY], *[f"c_{c}" for c in CLASS_OUTPUT])
    return out.withColumn("instance_usage", F.col("usage_quantity") * F.col("instance_scale"))


def pool_stats(lines: DataFrame, key=BILL_KEY) -> DataFrame:
    """Per pool: total cost, cost of fee lines, usage of usage lines and line counts.

    A usage line has a resource id; a fee line has none. ``pool_usage`` is
    NULL when the pool has no usage line with a usage figure.
    """
    usage_line = F.col("resource_id").isNotNull()
    return lines.groupBy(*key, *POOL_KEY[2:]).agg(
        exact_sum(F.col("unblended_cost")).alias("pool_cost"),
        exact_sum(F.when(~usage_line, F.col("unblended_cost"))).alias("fee_cost"),
        exact_sum(F.when(usage_line, F.col("instance_usage"))).alias("pool_usage"),
        F.count(F.when(usage_line, F.lit(1))).alias("usage_rows"),
        F.count(F.when(~usage_line, F.lit(1))).alias("fee_rows"),
    )


def amortize_costs(lines: DataFrame, key=BILL_KEY) -> DataFrame:
    """Add ``adjusted_cost``: the pool's cost re-spread over its usage lines by normalised usage.

    A line keeps its unblended cost when a pool key is NULL or the pool has
    no usable usage; otherwise usage lines get usage x pool cost / pool usage
    and fee lines 0. Per pool the adjusted costs sum to the unblended ones.
    """
    pool_key = [*key, *POOL_KEY[2:]]
    pools = pool_stats(lines, key).select(*pool_key, "pool_cost", "pool_usage")
    joined = lines.join(pools, pool_key, "left")
    pooled = F.col("pool_usage").isNotNull() & (F.col("pool_usage") != 0)
    for key in POOL_KEY[2:]:
        pooled = pooled & F.col(key).isNotNull()
    adjusted = (F.when(~pooled, F.col("unblended_cost"))
                .when(F.col("resource_id").isNotNull(),
                      F.col("instance_usage") * F.col("pool_cost") / F.col("pool_usage"))
                .otherwise(F.lit(0.0)))
    return joined.withColumn("adjusted_cost", adjusted).drop("pool_cost", "pool_usage")


def bill_figures(lines: DataFrame, vat_descriptions=(C.VAT_DESCRIPTION,),
                 support_label: str = "Support", key=BILL_KEY) -> DataFrame:
    """Per bill: cost sums for the untagged rate and the bill period, in one aggregation.

    Needs ``adjusted_cost``, ``platform`` and ``project`` on the lines. Tax
    lines are those with a tax description; support lines are those whose
    platform is the support label.
    """
    is_vat = F.col("item_description").isin(*vat_descriptions)
    return lines.groupBy(*key).agg(
        exact_sum_or_zero(F.col("adjusted_cost")).alias("total_cost_sum"),
        exact_sum_or_zero(F.when(F.col("project").isNull(), F.col("adjusted_cost"))).alias("untagged_cost_sum"),
        F.max(F.when(~F.col("platform").eqNullSafe(support_label), F.col("usage_start"))).alias("last_start"),
        F.min(F.when(is_vat, F.col("usage_start"))).alias("bill_start"),
        F.max(F.when(is_vat, F.col("usage_end"))).alias("vat_end"),
    )


def untagged_rate_column(total: Column, untagged: Column) -> Column:
    """total / (total - untagged), or 1 when untagged or the divisor is 0."""
    divisor = total - untagged
    return F.when((untagged == 0) | (divisor == 0), F.lit(1.0)).otherwise(total / divisor)


def untagged_rate(figures: DataFrame, key=BILL_KEY) -> DataFrame:
    """Per bill: total, untagged and the gross-up factor."""
    return figures.select(*key, "total_cost_sum", "untagged_cost_sum",
                          untagged_rate_column(F.col("total_cost_sum"),
                                               F.col("untagged_cost_sum")).alias("untagged_rate"))


def bill_period(figures: DataFrame, key=BILL_KEY) -> DataFrame:
    """Per bill: start, stop, terminate, cycle and whole hours left.

    Stop is the latest non-support usage start plus an hour; the cycle is the
    month of that start. Start and terminate come from the tax lines (NULL
    when the bill has none); terminate is the latest tax usage end plus a second.
    """
    stop = F.col("last_start") + F.expr("INTERVAL 1 HOUR")
    term = F.col("vat_end") + F.expr("INTERVAL 1 SECOND")
    out = figures.select(*key, "bill_start", stop.alias("bill_stop"), term.alias("bill_terminate"),
                         F.date_format("last_start", "yyyy-MM").alias("bill_cycle"))
    hours = F.floor(hours_between(F.col("bill_stop"), F.col("bill_terminate"))).cast("bigint")
    return out.withColumn("hours_left", hours)


def spread_untagged_costs(lines: DataFrame, rates: DataFrame, key=BILL_KEY) -> DataFrame:
    """Add ``total_cost``: adjusted cost x the bill's untagged rate on tagged lines, 0 on untagged ones."""
    joined = lines.join(rates.select(*key, "untagged_rate"), key, "left")
    total = F.when(F.col("project").isNull(), F.lit(0.0)).otherwise(F.col("adjusted_cost") * F.col("untagged_rate"))
    return joined.withColumn("total_cost", total).drop("untagged_rate")


def stamp_bill_period(lines: DataFrame, periods: DataFrame, key=BILL_KEY) -> DataFrame:
    """Copy each bill's start, stop, terminate and cycle onto its lines."""
    return lines.join(periods.select(*key, "bill_start", "bill_stop", "bill_terminate", "bill_cycle"),
                      key, "left")


def cost_tag_map(cost_tags: DataFrame) -> DataFrame:
    """One row per project of the cost-tag list: its group and division.

    NA-token cells count as NULL; among repeated keys the smallest line wins.
    Keys are matched as written (no trimming or case folding).
    """
    cleaned = cost_tags.select(*[null_if_na(F.col(c)).alias(c) for c in
                                 ["project", "project_group", "cost_division"]], "line_no")
    return (cleaned.where(F.col("project").isNotNull()).groupBy("project")
            .agg(F.min_by(F.struct("project_group", "cost_division"), "line_no").alias("t"))
            .select("project", "t.project_group", "t.cost_division"))


def join_cost_tags(lines: DataFrame, cost_tags: DataFrame) -> DataFrame:
    """Attach project group and cost division to every line; never adds or drops lines.

    The cost-tag list is hand-kept and small; the planner broadcasts it from
    its measured size and falls back to a shuffle join if it ever is not.
    """
    return lines.join(cost_tag_map(cost_tags), "project", "left")


def pool_splits(lines: DataFrame, key=BILL_KEY, vat_descriptions=(C.VAT_DESCRIPTION,)) -> DataFrame:
    """One aggregation pass: per pool and (usage line, tagged, tax line) split, exact sums and time bounds.

    Everything allocation needs per pool and per bill derives from this small
    table, so the bill lines are aggregated once.
    """
    usage_line = F.col("resource_id").isNotNull()
    return lines.groupBy(*key, *POOL_KEY[2:], usage_line.alias("is_usage"),
                         F.col("project").isNotNull().alias("is_tagged"),
                         F.coalesce(F.col("item_description").isin(*vat_descriptions), F.lit(False)).alias("is_vat")
                         ).agg(
        F.sum(F.col("unblended_cost").cast(MONEY_DECIMAL)).alias("cost"),
        *usage_sums(F.when(usage_line, F.col("instance_usage"))),
        F.max("usage_start").alias("max_start"),
        F.min("usage_start").alias("min_start"),
        F.max("usage_end").alias("max_end"),
        F.count(F.lit(1)).alias("rows"))


def pool_stats_from_splits(splits: DataFrame, key=BILL_KEY) -> DataFrame:
    """The columns of ``pool_stats`` (cost, fee cost, usage, line counts) from the pool splits."""
    return splits.groupBy(*key, *POOL_KEY[2:]).agg(
        F.sum("cost").cast("double").alias("pool_cost"),
        F.sum(F.when(~F.col("is_usage"), F.col("cost"))).cast("double").alias("fee_cost"),
        usage_total(F.sum("usage_whole"), F.sum("usage_part")).alias("pool_usage"),
        F.coalesce(F.sum(F.when(F.col("is_usage"), F.col("rows"))), F.lit(0)).cast("bigint").alias("usage_rows"),
        F.coalesce(F.sum(F.when(~F.col("is_usage"), F.col("rows"))), F.lit(0)).cast("bigint").alias("fee_rows"))


def pools_from_splits(splits: DataFrame, key=BILL_KEY) -> DataFrame:
    """Per pool: its cost and the usage of its usage lines (NULL when none)."""
    return splits.groupBy(*key, *POOL_KEY[2:]).agg(
        F.sum("cost").cast("double").alias("pool_cost"),
        usage_total(F.sum("usage_whole"), F.sum("usage_part")).alias("pool_usage"))


def _pooled(pool_usage: Column) -> Column:
    pooled = pool_usage.isNotNull() & (pool_usage != 0)
    for k in POOL_KEY[2:]:
        pooled = pooled & F.col(k).isNotNull()
    return pooled


def figures_from_splits(splits: DataFrame, pools: DataFrame, key=BILL_KEY,
                        support_label: str = "Support") -> DataFrame:
    """Per bill: the sums and period inputs ``bill_figures`` gives, derived from the pool splits.

    A pooled split's adjusted cost is its usage x pool cost / pool usage (0
    for fee splits); an unpooled split keeps its unblended cost.
    """
    pool_key = [*key, *POOL_KEY[2:]]
    nullsafe = [splits[c].eqNullSafe(pools[c]) for c in pool_key]
    joined = splits.join(pools, nullsafe, "left").select(splits["*"], pools["pool_cost"], pools["pool_usage"])
    adjusted = (F.when(~_pooled(F.col("pool_usage")), F.col("cost").cast("double"))
                .when(F.col("is_usage"), usage_total(F.col("usage_whole"), F.col("usage_part")) * F.col("pool_cost") / F.col("pool_usage"))
                .otherwise(F.lit(0.0)))
    with_adj = joined.withColumn("adj", adjusted)
    return with_adj.groupBy(*key).agg(
        F.coalesce(F.sum(F.col("adj").cast(MONEY_DECIMAL)).cast("double"), F.lit(0.0)).alias("total_cost_sum"),
        F.coalesce(F.sum(F.when(~F.col("is_tagged"), F.col("adj")).cast(MONEY_DECIMAL)).cast("double"),
                   F.lit(0.0)).alias("untagged_cost_sum"),
        F.max(F.when(~F.col("platform").eqNullSafe(support_label), F.col("max_start"))).alias("last_start"),
        F.min(F.when(F.col("is_vat"), F.col("min_start"))).alias("bill_start"),
        F.max(F.when(F.col("is_vat"), F.col("max_end"))).alias("vat_end"))


def allocation_table(splits: DataFrame, key=BILL_KEY) -> DataFrame:
    """Per pool: pool cost and usage plus its bill's untagged rate and period, for one lookup per line.

    Pool keys may be NULL, so they are matched through NULL-safe stand-ins.
    The table has one row per pool, bounded by bills x catalogue entries.
    """
    pools = pools_from_splits(splits, key)
    figures = figures_from_splits(splits, pools, key)
    per_bill = untagged_rate(figures, key).join(bill_period(figures, key), key)
    table = pools.join(per_bill.select(*key, "untagged_rate", "bill_start", "bill_stop", "bill_terminate",
                                       "bill_cycle"), key, "left")
    return table.select(*key, *[F.coalesce(F.col(c), F.lit(NULL_KEY)).alias(f"k_{c}") for c in POOL_KEY[2:]],
                        "pool_cost", "pool_usage", "untagged_rate", "bill_start", "bill_stop", "bill_terminate",
                        "bill_cycle")


def apply_allocation(lines: DataFrame, table: DataFrame, key=BILL_KEY) -> DataFrame:
    """Adjusted and total cost and the bill period of every line, in one join with ``allocation_table``."""
    keyed = lines.select("*", *[F.coalesce(F.col(c), F.lit(NULL_KEY)).alias(f"k_{c}") for c in POOL_KEY[2:]])
    joined = keyed.join(table, [*key, *[f"k_{c}" for c in POOL_KEY[2:]]], "left")
    adjusted = (F.when(~_pooled(F.col("pool_usage")), F.col("unblended_cost"))
                .when(F.col("resource_id").isNotNull(),
                      F.col("instance_usage") * F.col("pool_cost") / F.col("pool_usage"))
                .otherwise(F.lit(0.0)))
    total = F.when(F.col("project").isNull(), F.lit(0.0)).otherwise(F.col("adjusted_cost") * F.col("untagged_rate"))
    return (joined.withColumn("adjusted_cost", adjusted).withColumn("total_cost", total)
            .drop("pool_cost", "pool_usage", "untagged_rate", *[f"k_{c}" for c in POOL_KEY[2:]]))


def allocate(traced: DataFrame, cost_tags: DataFrame, key=BILL_KEY,
             classes: DataFrame | None = None, keep: Callable[[DataFrame, str], DataFrame] = lambda table, name: table) -> DataFrame:
    """The allocated bill from a traced (and monitoring-tagged) bill.

    ``key`` names a bill: payer and month for current deliveries, plus
    ``file_id`` when several deliveries of a month are allocated side by side.
    ``classes`` is an optional ``classification_table`` to look classes up
    instead of evaluating the rules on every line. ``keep`` may store the small
    tables made on the way, so that lines are aggregated once and meet a table
    of known size.
    Returns the allocated layout with ``bill_month`` and the line keys in front.
    """
    tagged = join_cost_tags(traced, cost_tags)
    lines = classify(tagged) if classes is None else apply_classification(tagged, classes)
    table = keep(allocation_table(keep(pool_splits(lines, key), "pool_splits"), key), "allocation_table")
    return apply_allocation(lines, table, key).select(*ALLOCATED_COLUMNS)
