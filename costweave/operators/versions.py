"""Bill versions: estimated snapshots, final bills and which one a month publishes.

A bill file name can be delivered more than once: first as an estimated
snapshot, later as the final bill. Every delivery is allocated on its own
(keyed by ``file_id``) and flagged; resolution then keeps, per bill, the
latest final delivery when one exists, else the latest estimate. Whole
deliveries are kept or dropped, so a bill never mixes versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.operators import allocate as A
from costweave.operators import trace
from costweave.operators.ingest import CHARGE_TYPES
from costweave.schemas import VERSION_COLUMNS

ESTIMATED_INVOICE = "Estimated"
BILL_KEY = ["payer_account_id", "bill_month"]
VERSION_KEY = ["payer_account_id", "bill_month", "file_id"]


def estimated_flags(items: DataFrame, files: DataFrame, marker: str = ESTIMATED_INVOICE) -> DataFrame:
    """One row per delivery: payer, bill month and whether any charge line is estimated.

    The aggregate is partial per task, and its output has one row per
    delivery, so the join with the file table is small.
    """
    flags = (items.where(F.col("record_type").isin(*CHARGE_TYPES))
             .groupBy("file_id")
             .agg(F.bool_or(F.col("invoice_id") == marker).alias("is_estimated")))
    return (files.select("file_id", "payer_account_id", "bill_month", "delivered_at")
            .join(flags, "file_id", "left")
            .withColumn("is_estimated", F.coalesce(F.col("is_estimated"), F.lit(False))))


def allocate_versions(all_normalized: DataFrame, current_repair_table: DataFrame, overrides: DataFrame,
                      cost_tags: DataFrame, flags: DataFrame) -> DataFrame:
    """Allocate every delivery as if it were current and flag it estimated or final.

    Tracing rule 4 of each delivery reads the current next bill's repair table.
    """
    traced = trace.trace_versions(all_normalized, current_repair_table, overrides)
    allocated = A.allocate(traced, cost_tags, key=VERSION_KEY)
    return (allocated.join(flags.select("file_id", "is_estimated"), "file_id", "left")
            .select(*VERSION_COLUMNS))


def latest_versions(flags: DataFrame) -> DataFrame:
    """Per bill: the latest final delivery and the latest estimated delivery (either may be NULL)."""
    order = F.struct("delivered_at", "file_id")
    return flags.groupBy(*BILL_KEY).agg(
        F.max_by(F.when(~F.col("is_estimated"), F.col("file_id")),
                 F.when(~F.col("is_estimated"), order)).alias("final_file_id"),
        F.max_by(F.when(F.col("is_estimated"), F.col("file_id")),
                 F.when(F.col("is_estimated"), order)).alias("estimated_file_id"),
    )


def promotable_months(flags: DataFrame) -> DataFrame:
    """Bills with both an estimated and a final delivery, with the latest final one."""
    return (latest_versions(flags)
            .where(F.col("final_file_id").isNotNull() & F.col("estimated_file_id").isNotNull())
            .select(*BILL_KEY, "final_file_id"))


def chosen_deliveries(flags: DataFrame) -> DataFrame:
    """Per bill: the delivery to publish (latest final, else latest estimate)."""
    return (latest_versions(flags)
            .select(*BILL_KEY, F.coalesce("final_file_id", "estimated_file_id").alias("file_id")))


def resolve_bill_versions(versions: DataFrame, flags: DataFrame) -> DataFrame:
    """Keep only the lines of each bill's chosen delivery.

    The chosen-delivery table has one row per bill, so this is a semi join
    the planner broadcasts.
    """
    chosen = chosen_deliveries(flags).select("file_id")
    return versions.join(chosen, "file_id", "left_semi").select(*versions.columns)


def final_deliveries(flags: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """``file_id`` of each bill's latest final delivery for months in [first_month, last_month]."""
    return (latest_versions(flags).where(F.col("final_file_id").isNotNull()
                                         & F.col("bill_month").between(first_month, last_month))
            .select(F.col("final_file_id").alias("file_id")))


def final_versions(versions: DataFrame, flags: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Lines of each bill's latest final delivery for months in [first_month, last_month]."""
    finals = final_deliveries(flags, first_month, last_month)
    return (versions.where(F.col("bill_month").between(first_month, last_month))
            .join(finals, "file_id", "left_semi").select(*versions.columns))
