"""Check the lines of a bill against the totals it states."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.functions.money import MONEY_DECIMAL
from costweave.operators.ingest import CHARGE_TYPES

# Each kind of total line, and the column whose value its charges share (none: all charges of the delivery).
TOTALS = {"AccountTotal": "linked_account_id", "InvoiceTotal": "invoice_id", "StatementTotal": None}


def bill_total_reconciliation(items: DataFrame, current_files: DataFrame) -> DataFrame:
    """Every total line of the current deliveries beside the sum of the charges it stands for.

    One pass over the charges sums them by account and invoice; all three kinds
    of totals are grouping sets of those few rows. Ids match exactly, and a
    NULL id only matches NULL.
    """
    lines = items.join(current_files.select("file_id", "bill_month"), "file_id")
    charges = lines.where(F.col("record_type").isin(*CHARGE_TYPES))
    cost = F.sum(F.col("unblended_cost").cast(MONEY_DECIMAL))
    by_id = charges.groupBy("file_id", "linked_account_id", "invoice_id").agg(cost.alias("cost"), F.count("*").alias("n"))
    sets = [["file_id", column] if column else ["file_id"] for column in TOTALS.values()]
    kind = F.when(F.grouping("linked_account_id") == 0, "AccountTotal").when(F.grouping("invoice_id") == 0, "InvoiceTotal")
    sums = by_id.groupingSets([[F.col(c) for c in s] for s in sets], F.col("file_id"), F.col("linked_account_id"), F.col("invoice_id")).agg(
        kind.alias("kind"), F.sum("cost").cast("double").alias("summed_cost"), F.sum("n").alias("line_count"))
    sums = sums.select(F.col("file_id").alias("of_file"), F.coalesce("kind", F.lit("StatementTotal")).alias("kind"),
                       F.coalesce("linked_account_id", "invoice_id").alias("id"), "summed_cost", "line_count")
    own_id = F.when(F.col("record_type") == "AccountTotal", F.col("linked_account_id")).when(F.col("record_type") == "InvoiceTotal", F.col("invoice_id"))
    totals = lines.where(F.col("record_type").isin(*TOTALS)).withColumn("own_id", own_id)
    joined = totals.join(sums, (F.col("file_id") == F.col("of_file")) & (F.col("record_type") == F.col("kind")) & F.col("own_id").eqNullSafe(F.col("id")), "left")
    summed = F.coalesce("summed_cost", F.lit(0.0))
    return joined.select("file_id", "line_no", "payer_account_id", "bill_month", "record_type", F.col("unblended_cost").alias("stated_cost"),
                         summed.alias("summed_cost"), (F.col("unblended_cost") - summed).alias("difference"),
                         F.coalesce("line_count", F.lit(0)).alias("line_count"))
