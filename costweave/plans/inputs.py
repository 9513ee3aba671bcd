"""Lazy building blocks shared by the jobs: the bill at each stage of processing.

``BillStages`` reads the input tables of one folder and exposes the
normalised, traced and allocated bill as lazy DataFrames. Nothing runs until
a job asks for a result, and each stage is built once per instance so jobs
that combine stages reuse the same plan fragments.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.functions.timefmt import ntz_literal
from costweave.operators import allocate as A
from costweave.operators import ingest, trace
from costweave.operators import versions as V
from costweave.schemas import ALLOCATED_COLUMNS, DEFAULT_PROJECT, VERSION_COLUMNS
from costweave.session import stash
from costweave.sources import tables, tag_lists


# Repair tables with up to this many rows that have an effect (one per payer, month and
# resource, about 300 bytes each in a task's memory) are broadcast; larger ones are
# shuffle-joined with salting.
BROADCAST_ROWS = 1_000_000


class BillStages:
    """The bill tables of folder ``base`` and the bill at each processing stage."""

    def __init__(self, spark: SparkSession, base: str, default_project: str = DEFAULT_PROJECT,
                 materialize: bool = True, as_of=None, months: list[str] | None = None,
                 seed: DataFrame | None = None, lists: str | None = None):
        """``as_of`` hides deliveries made after it; ``months`` limits the bill months read;
        ``seed`` is a stored traced bill of the month after ``months`` (tags flow back from it);
        ``lists`` is a folder with the hand-kept CSV lists, used in place of the tables."""
        self.spark = spark
        self.base = base
        self.default_project = default_project
        self.materialize = materialize
        self.as_of = as_of
        self.months = months
        self.seed = seed
        self.lists = lists

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        """Store an intermediate that several branches read, unless running fully lazy."""
        return stash(df, name) if self.materialize else df

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.base, name)

    @cached_property
    def files(self) -> DataFrame:
        """Every delivery (made by ``as_of``, of ``months``), with its bill month."""
        files = tables.bill_files(self.spark, self.base)
        if self.as_of is not None:
            files = files.where(F.col("delivered_at") <= ntz_literal(self.as_of))
        if self.months is not None:
            files = files.where(F.col("bill_month").isin(*self.months))
        return files

    @cached_property
    def current_files(self) -> DataFrame:
        """The current (latest) delivery of each bill file."""
        return tables.current_deliveries(self.files)

    @cached_property
    def items(self) -> DataFrame:
        return self.table("bill_items")

    @cached_property
    def overrides(self) -> DataFrame:
        return tag_lists.override_list(self.spark, self.lists) if self.lists else self.table("resource_overrides")

    @cached_property
    def cost_tags(self) -> DataFrame:
        return tag_lists.cost_tag_list(self.spark, self.lists) if self.lists else self.table("cost_tags")

    @cached_property
    def normalized(self) -> DataFrame:
        """Charge lines of every current delivery, normalised."""
        return ingest.normalize_bills(self.items, self.current_files, self.default_project)

    @cached_property
    def all_versions_normalized(self) -> DataFrame:
        """Charge lines of every delivery (current or superseded), normalised."""
        return ingest.normalize_bills(self.items, self.files, self.default_project)

    @cached_property
    def repair_table(self) -> DataFrame:
        """Per (payer, month, resource): the project untagged lines get, and the watched instance's.

        Stored, so the planner sees its real size: while it is small it is
        broadcast to the bill's scan tasks and the bill is never shuffled;
        beyond the broadcast limit the join falls back to a shuffle join.
        """
        seed = trace.seed_tags(self.seed) if self.seed is not None else None
        table = trace.with_instance_fill(trace.resource_months(self.normalized, self.overrides, seed))
        return self._keep(table, "repair_table")

    @cached_property
    def repair_plan(self) -> dict:
        """How to join the repair table: broadcast when its row count is within the limit, else salted.

        The count runs on the stored (small) table, so it is a cheap, exact size check.
        """
        if not self.materialize:
            return {}
        rows = trace.with_effect(self.repair_table).count()
        if rows <= BROADCAST_ROWS:
            return {"broadcast": True}
        return {"hot_lines": trace.HOT_LINES}

    @cached_property
    def traced(self) -> DataFrame:
        """The normalised bill with missing projects repaired (rules 1 to 4)."""
        return trace.apply_fill(self.normalized, self.repair_table, **self.repair_plan)

    @cached_property
    def monitored(self) -> DataFrame:
        """The traced bill with monitoring lines charged to their instance's project."""
        return trace.apply_fill(self.normalized, self.repair_table, monitoring=True, **self.repair_plan)

    @cached_property
    def classes(self) -> DataFrame:
        """Classification of every distinct (product, usage type, description) of the bill, stored."""
        table = A.classification_table(self.all_versions_normalized)
        return stash(table, "classes") if self.materialize else table

    @cached_property
    def classified(self) -> DataFrame:
        """Monitoring-tagged lines with hierarchy and classification."""
        tagged = A.join_cost_tags(self.monitored, self.cost_tags)
        return A.apply_classification(tagged, self.classes)

    @cached_property
    def splits(self) -> DataFrame:
        """Per pool and (usage, tagged, tax) split: exact sums and time bounds; stored, it is small."""
        return self._keep(A.pool_splits(self.classified), "pool_splits")

    @cached_property
    def allocation_table(self) -> DataFrame:
        """Per pool: cost, usage, and its bill's untagged rate and period; stored, so lines meet it without a shuffle."""
        return self._keep(A.allocation_table(self.splits), "allocation_table")

    @cached_property
    def figures(self) -> DataFrame:
        """Per-bill sums and period inputs (one row per bill)."""
        return A.figures_from_splits(self.splits, A.pools_from_splits(self.splits))

    @cached_property
    def amortized(self) -> DataFrame:
        """Classified lines with ``adjusted_cost`` (and ``total_cost`` and the bill period)."""
        return A.apply_allocation(self.classified, self.allocation_table)

    @cached_property
    def allocated(self) -> DataFrame:
        """The fully allocated bill of every current delivery."""
        return self.amortized.select(*ALLOCATED_COLUMNS)

    @cached_property
    def estimated_flags(self) -> DataFrame:
        """Per delivery: whether any of its charge lines carries the 'Estimated' invoice id."""
        return self._keep(V.estimated_flags(self.items, self.files), "estimated_flags")

    @cached_property
    def versions(self) -> DataFrame:
        """Every delivery allocated as if current, flagged estimated or final."""
        return self.allocated_deliveries(self.files)

    def resolved(self, months: list[str] | None = None) -> DataFrame:
        """One version per bill (of ``months``): only the deliveries that are published get allocated."""
        chosen = V.chosen_deliveries(self.estimated_flags)
        if months is not None:
            chosen = chosen.where(F.col("bill_month").isin(*months))
        return self.allocated_deliveries(self.files.join(chosen.select("file_id"), "file_id", "left_semi"))

    def finals(self, first_month: str, last_month: str) -> DataFrame:
        """The latest final delivery of each bill of a range of months, allocated; superseded deliveries are not."""
        chosen = V.final_deliveries(self.estimated_flags, first_month, last_month)
        return self.allocated_deliveries(self.files.join(chosen, "file_id", "left_semi"))

    def allocated_deliveries(self, files: DataFrame) -> DataFrame:
        """The deliveries in ``files``, each allocated as if it were current."""
        current = self.repair_table.select(*trace.RESOURCE_KEY, "fill")
        if self.seed is not None:
            # Rule 4 of the scope's last month reads the stored traced month after the scope.
            seeded = trace.seed_tags(self.seed).select(*trace.RESOURCE_KEY, F.col("seed").alias("fill"))
            current = current.unionByName(seeded.join(current.select(*trace.RESOURCE_KEY),
                                                      trace.RESOURCE_KEY, "left_anti"))
        lines = ingest.normalize_bills(self.items, files, self.default_project)
        stored = {"keep": self._keep, "broadcast_rows": BROADCAST_ROWS} if self.materialize else {}
        traced = self._keep(trace.trace_versions(lines, current, self.overrides, **stored), "versions_traced")
        classes = self._keep(A.classification_table(traced), "version_classes")
        allocated = A.allocate(traced, self.cost_tags, key=V.VERSION_KEY, classes=classes, keep=self._keep)
        flags = self.estimated_flags.select("file_id", "is_estimated")
        return allocated.join(flags, "file_id", "left").select(*VERSION_COLUMNS)


def line_keys(df: DataFrame, *cols: str) -> DataFrame:
    """Project the line key and ``cols``."""
    return df.select("file_id", "line_no", *[F.col(c) for c in cols])
