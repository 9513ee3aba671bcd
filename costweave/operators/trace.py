"""Repair missing project tags on bill lines.

A line's project is the first non-NULL of:

1. its own tag;
2. the first tag (by ``line_seq``) of the same resource in the same bill;
3. the resource's first usable override (by override ``line_no``);
4. the resource's first repaired project in the same payer's next bill.

Rule 4 is applied newest month first, so a tag flows back through a run of
consecutive months and stops at a month without the resource. Instead of a
month-by-month loop this is solved in closed form on a small table with one
row per (payer, month, resource): runs of consecutive months are numbered
(gaps and islands) and, inside a run, the nearest later first-tag is carried
back. The bill is joined once to that table, so it is shuffled once whatever
the number of months. Rows without a resource id never match and keep their
project.

Monitoring lines (instance metrics billed under an ARN that names the
instance) are then charged to the project of the instance they watch; that
lookup runs on the same small table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costweave.functions.text import NA_TOKENS, is_usable_tag
from costweave.functions.timefmt import add_months_key, month_index

BILL_KEY = ["payer_account_id", "bill_month"]
RESOURCE_KEY = ["payer_account_id", "bill_month", "resource_id"]

EC2_PRODUCT = "Amazon Elastic Compute Cloud"
MONITOR_USAGE = "MetricMonitorUsage"
INSTANCE_MARKER = "instance/"

# Rules of the repair, applied cumulatively.
WITHIN_MONTH, FROM_OVERRIDES, FROM_NEXT_MONTH = 2, 3, 4


def first_project(project: Column, order: Column) -> Column:
    """Aggregate: the non-NULL project with the smallest ``order`` (NULL if none)."""
    return F.min_by(project, F.when(project.isNotNull(), order))


def first_tags(bill: DataFrame) -> DataFrame:
    """One row per (payer, month, resource) with the resource's first own tag in that bill.

    A partial aggregation: each task combines its lines before the shuffle,
    so a resource that carries a large share of the bill costs no more than
    any other.
    """
    return (bill.where(F.col("resource_id").isNotNull())
            .groupBy(*RESOURCE_KEY)
            .agg(first_project(F.col("project"), F.col("line_seq")).alias("first_own"),
                 F.count(F.lit(1)).alias("lines"), untagged_lines()))


def untagged_lines() -> Column:
    """Aggregate: the lines without a project, as ``untagged``."""
    return F.count_if(F.col("project").isNull()).alias("untagged")


def with_effect(table: DataFrame) -> DataFrame:
    """The rows of a repair table that can change the project of a line.

    Resources that are tagged on every line, or that nothing gives a project
    to, need no lookup.
    """
    effect = (F.col("untagged") > 0) & F.col("fill").isNotNull()
    return table.where(effect | F.col("instance_fill").isNotNull() if "instance_fill" in table.columns else effect)


def usable_overrides(overrides: DataFrame, tokens=NA_TOKENS) -> DataFrame:
    """One row per resource: its first override (by line) whose project is usable.

    Overrides with a NULL, empty or NA-token project are skipped; others are
    used as written (no trimming). Resource ids match exactly.
    """
    return (overrides.where(is_usable_tag(F.col("project"), tokens) & F.col("resource_id").isNotNull())
            .groupBy("resource_id")
            .agg(F.min_by("project", "line_no").alias("override")))


def seed_tags(stored_traced: DataFrame) -> DataFrame:
    """First repaired project per (payer, month, resource) of a stored traced bill.

    Used to seed rule 4 when a run covers only some months: the stored traced
    month after the run's scope supplies the tags that flow back.
    """
    return first_tags(stored_traced).withColumnRenamed("first_own", "seed")


def resource_months(bill: DataFrame, overrides: DataFrame | None, seed: DataFrame | None = None,
                    upto: int = FROM_NEXT_MONTH) -> DataFrame:
    """The repair table: one row per (payer, month, resource) with ``fill``.

    ``fill`` is the project a resource's untagged lines get in that bill, which
    is also the first non-NULL repaired project of the resource there.
    ``upto`` limits the rules applied (2, 3 or 4).
    """
    tags = first_tags(bill).withColumn("is_seed", F.lit(False))
    if seed is not None and upto >= FROM_NEXT_MONTH:
        extra = (seed.select(*RESOURCE_KEY, F.col("seed").alias("first_own"), F.lit(0).cast("bigint").alias("lines"),
                             F.lit(0).cast("bigint").alias("untagged"))
                 .withColumn("is_seed", F.lit(True)))
        # A seed month already present in the bill is recomputed, not seeded.
        extra = extra.join(tags.select(*RESOURCE_KEY), RESOURCE_KEY, "left_anti")
        tags = tags.unionByName(extra)
    if overrides is not None and upto >= FROM_OVERRIDES:
        tags = tags.join(usable_overrides(overrides), "resource_id", "left")
    else:
        tags = tags.withColumn("override", F.lit(None).cast("string"))

    if upto < FROM_NEXT_MONTH:
        fill = F.coalesce(F.col("first_own"), F.col("override"))
        return tags.where(~F.col("is_seed")).select(*RESOURCE_KEY, "first_own", "lines", "untagged", fill.alias("fill"))

    # Gaps and islands: consecutive months of a resource share an island id.
    by_resource = Window.partitionBy("payer_account_id", "resource_id").orderBy("m")
    island = (tags.withColumn("m", month_index(F.col("bill_month")))
              .withColumn("island", F.col("m") - F.row_number().over(by_resource)))
    later_in_island = (Window.partitionBy("payer_account_id", "resource_id", "island")
                       .orderBy("m").rowsBetween(Window.currentRow, Window.unboundedFollowing))
    carried = F.first("first_own", ignorenulls=True).over(later_in_island)
    fill = F.coalesce(F.col("first_own"), F.col("override"), carried)
    return (island.select(*RESOURCE_KEY, "first_own", "lines", "untagged", "is_seed", fill.alias("fill"))
            .where(~F.col("is_seed")).drop("is_seed"))


def is_monitoring(product: Column, usage_type: Column, resource_id: Column) -> Column:
    """True for EC2 metric-monitoring lines billed under an ARN that names an instance."""
    return ((product == EC2_PRODUCT)
            & (F.instr(usage_type, MONITOR_USAGE) > 0)
            & (F.instr(resource_id, INSTANCE_MARKER) > 1))


def watched_instance(resource_id: Column) -> Column:
    """The text after the first 'instance/' of a monitoring resource id."""
    return F.regexp_extract(resource_id, r"(?s)^.*?instance/(.*)$", 1)


def with_instance_fill(table: DataFrame) -> DataFrame:
    """Add ``instance_fill``: for resources naming an instance, that instance's fill in the same bill."""
    named = (table.where(F.instr("resource_id", INSTANCE_MARKER) > 1)
             .select(*BILL_KEY, "resource_id", watched_instance(F.col("resource_id")).alias("instance_id")))
    instances = table.select(*BILL_KEY, F.col("resource_id").alias("instance_id"),
                             F.col("fill").alias("instance_fill"))
    looked_up = (named.join(instances, [*BILL_KEY, "instance_id"], "inner")
                 .select(*RESOURCE_KEY, "instance_fill"))
    return table.join(looked_up, RESOURCE_KEY, "left")


def _join_key(bill: DataFrame) -> Column:
    """Join key for the repair table.

    Lines without a resource id never match; they get one of 64 private keys
    (by line) instead of NULL so they spread over tasks rather than landing on
    the single partition NULL hashes to.
    """
    salt = F.concat(F.lit("\u0000"), F.pmod(F.col("line_seq"), F.lit(64)).cast("string"))
    return F.coalesce(F.col("resource_id"), salt)


# A resource with more lines than this in one bill is hot: its lines are split
# over SALT_BUCKETS join keys. Hot keys number at most lines / HOT_LINES, so
# their list is small enough to broadcast whatever the bill size.
HOT_LINES = 5_000_000
SALT_BUCKETS = 64


def lookup_join(lines: DataFrame, table: DataFrame, keys: list[str], broadcast: bool = False,
                hot_lines: int | None = None, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Left-join the rows of the repair table ``table`` that have an effect onto ``lines``.

    ``table`` has all keys, each with its count of ``lines`` and ``untagged`` ones.
    ``broadcast`` ships the table to every task (the caller has checked its
    size), so the lines are not shuffled. Otherwise the join shuffles on the
    keys; when ``hot_lines`` is given, keys with more lines than that are
    salted: their lines spread over ``buckets`` join keys by ``line_seq`` and
    their table row is repeated once per bucket, so a key holding a third of
    all lines still spreads over many tasks. Only the (bounded) list of hot
    keys is broadcast.
    """
    used = with_effect(table).drop("lines", "untagged")
    if broadcast:
        return lines.join(F.broadcast(used), keys, "left")
    if hot_lines is None:
        return lines.join(used, keys, "left")
    hot = table.where(F.col("lines") > hot_lines).select(*keys, F.lit(True).alias("_hot"))
    salted = (lines.join(F.broadcast(hot), keys, "left")
              .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.col("line_seq"), F.lit(buckets)))
                          .otherwise(F.lit(0)).cast("int"))
              .drop("_hot"))
    spread = (used.join(F.broadcast(hot), keys, "left")
              .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                                             .otherwise(F.array(F.lit(0)))))
              .drop("_hot"))
    return salted.join(spread, [*keys, "_salt"], "left").drop("_salt")


def apply_fill(bill: DataFrame, table: DataFrame, monitoring: bool = False, broadcast: bool = False,
               hot_lines: int | None = None, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Fill each line's missing project from the repair table; optionally re-charge monitoring lines.

    ``broadcast`` ships the repair table to every task (the caller has checked
    its size), so the bill is not shuffled at all. Otherwise the join shuffles
    on (payer, month, resource); when ``hot_lines`` is given, resources with
    more lines than that in a bill are salted: their lines spread over
    ``buckets`` keys and their repair row is repeated once per bucket, so a
    resource holding a third of the bill still spreads over many tasks.
    """
    cols = bill.columns
    keyed = bill.withColumn("_rkey", _join_key(bill))
    right = table.select(*BILL_KEY, F.col("resource_id").alias("_rkey"), "fill", "lines", "untagged",
                         *(["instance_fill"] if monitoring else []))
    joined = lookup_join(keyed, right, [*BILL_KEY, "_rkey"], broadcast, hot_lines, buckets)
    project = F.coalesce(F.col("project"), F.col("fill"))
    if monitoring:
        charge = is_monitoring(F.col("product_name"), F.col("usage_type"), F.col("resource_id"))
        project = F.when(charge & F.col("instance_fill").isNotNull(), F.col("instance_fill")).otherwise(project)
    return joined.select(*[project.alias("project") if c == "project" else F.col(c) for c in cols])


def trace_projects(bill: DataFrame, overrides: DataFrame | None, seed: DataFrame | None = None,
                   upto: int = FROM_NEXT_MONTH) -> DataFrame:
    """Repair the project of every line of a normalised bill (rules 1 to ``upto``)."""
    return apply_fill(bill, resource_months(bill, overrides, seed, upto))


def trace_and_tag_monitoring(bill: DataFrame, overrides: DataFrame | None,
                             seed: DataFrame | None = None) -> DataFrame:
    """Repair projects and charge monitoring lines to their instance's project, in one join."""
    table = with_instance_fill(resource_months(bill, overrides, seed))
    return apply_fill(bill, table, monitoring=True)


def tag_monitoring_usage(traced: DataFrame) -> DataFrame:
    """Charge monitoring lines of an already traced bill to the project of the instance they watch.

    The instance's project is its first non-NULL project by ``line_seq`` in
    the same bill; it replaces the monitoring line's project even when that
    was set. Other lines are unchanged.
    """
    table = first_tags(traced).withColumnRenamed("first_own", "fill")
    table = with_instance_fill(table).drop("fill").withColumn("fill", F.lit(None).cast("string"))
    return apply_fill(traced, table, monitoring=True)


def trace_versions(deliveries: DataFrame, current_table: DataFrame, overrides: DataFrame | None,
                   hot_lines: int | None = HOT_LINES, keep: Callable[[DataFrame, str], DataFrame] | None = None,
                   broadcast_rows: int = 0) -> DataFrame:
    """Repair every delivery of a bill as if it were the current one.

    ``deliveries`` holds normalised lines of any delivery (``file_id`` tells
    them apart); rules 1 to 3 use the delivery itself and rule 4 reads the
    current next bill's repair table ``current_table``. Monitoring lines are
    charged to their instance inside the same delivery. ``keep`` stores the
    repair table; with at most ``broadcast_rows`` rows of effect it is then broadcast and
    the lines are not shuffled.
    """
    key = ["file_id", *RESOURCE_KEY]
    own = (deliveries.where(F.col("resource_id").isNotNull()).groupBy(*key)
           .agg(first_project(F.col("project"), F.col("line_seq")).alias("first_own"),
                F.count(F.lit(1)).alias("lines"), untagged_lines()))
    nxt = current_table.select(
        "payer_account_id", add_months_key(F.col("bill_month"), -1).alias("bill_month"),
        "resource_id", F.col("fill").alias("next_fill"))
    table = own.join(nxt, RESOURCE_KEY, "left")
    if overrides is not None:
        table = table.join(usable_overrides(overrides), "resource_id", "left")
    else:
        table = table.withColumn("override", F.lit(None).cast("string"))
    table = table.select(*key, "lines", "untagged", F.coalesce("first_own", "override", "next_fill").alias("fill"))

    named = (table.where(F.instr("resource_id", INSTANCE_MARKER) > 1)
             .select("file_id", "resource_id", watched_instance(F.col("resource_id")).alias("instance_id")))
    instances = table.select("file_id", F.col("resource_id").alias("instance_id"),
                             F.col("fill").alias("instance_fill"))
    table = table.join(named.join(instances, ["file_id", "instance_id"], "inner")
                       .select("file_id", "resource_id", "instance_fill"),
                       ["file_id", "resource_id"], "left")

    cols = deliveries.columns
    keyed = deliveries.withColumn("_rkey", _join_key(deliveries))
    right = table.select("file_id", F.col("resource_id").alias("_rkey"), "fill", "instance_fill", "lines", "untagged")
    if keep:
        right = keep(right, "versions_repair")
    small = keep is not None and with_effect(right).count() <= broadcast_rows
    joined = lookup_join(keyed, right, ["file_id", "_rkey"], small, hot_lines)
    charge = is_monitoring(F.col("product_name"), F.col("usage_type"), F.col("resource_id"))
    project = F.coalesce(F.col("project"), F.col("fill"))
    project = F.when(charge & F.col("instance_fill").isNotNull(), F.col("instance_fill")).otherwise(project)
    return joined.select(*[project.alias("project") if c == "project" else F.col(c) for c in cols])
