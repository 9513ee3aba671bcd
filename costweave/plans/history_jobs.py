"""Version and history jobs: allocate every delivery, resolve versions, publish history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.functions.money import exact_sum
from costweave.functions.timefmt import ntz_literal
from costweave.operators import reports, scopes
from costweave.operators import versions as V
from costweave.plans import history as H
from costweave.plans.inputs import BillStages
from costweave.schemas import ALLOCATED_PUBLISHED, PUBLISHED_COLUMNS, published_schema
from costweave.session import scratch_path, stash
from costweave.sources.csv_io import read_csv, write_quoted_csv

# When the history that ``restate_changed_months`` brings up to date was published.
PUBLISHED_AT = dt.datetime(2017, 12, 2)


def allocated_versions(spark: SparkSession, base: str) -> DataFrame:
    """Every delivery allocated; estimated and final versions written to separate outputs."""
    versions = BillStages(spark, base).versions
    out = scratch_path(spark, "allocated_versions")
    versions.write.mode("overwrite").partitionBy("is_estimated", "bill_month").parquet(out)
    return spark.read.schema(versions.schema).parquet(out).select(*versions.columns)


def promotable_months(spark: SparkSession, base: str) -> DataFrame:
    """Bills with both an estimated and a final delivery."""
    return V.promotable_months(BillStages(spark, base).estimated_flags)


def resolve_bill_versions(spark: SparkSession, base: str) -> DataFrame:
    """One version per bill: the latest final, else the latest estimate."""
    return BillStages(spark, base).resolved()


def rebuild_history(spark: SparkSession, base: str, as_of: dt.datetime | None = None, root: str | None = None) -> DataFrame:
    """Reload the whole history from the deliveries made by ``as_of`` (all if None) and update the marker.

    ``root`` is the folder that holds ``history`` and ``marker``; without it a new history is started.
    """
    resolved = BillStages(spark, base, as_of=as_of).resolved()
    root = root or scratch_path(spark, "history")
    H.overwrite_history(resolved, f"{root}/history")
    history = H.read_history(spark, f"{root}/history", H.history_schema(resolved))
    H.write_marker(history, f"{root}/marker")
    return history


def latest_bill_stop(spark: SparkSession, base: str) -> DataFrame:
    """The freshness marker of a fully rebuilt history."""
    return H.latest_bill_stop(rebuild_history(spark, base))


def restate_month(spark: SparkSession, base: str, month: str = "2017-11", root: str | None = None) -> DataFrame:
    """Recompute one month and replace only its partition in the history; the marker is left alone.

    ``root`` is the folder that holds ``history`` and ``marker``; without it a new history is started.
    """
    resolved = BillStages(spark, base).resolved([month])
    path = f"{root or scratch_path(spark, 'history')}/history"
    H.replace_months(spark, resolved, [month], path)
    return H.read_history(spark, path, H.history_schema(resolved)).where(F.col("bill_month") == month)


def refresh_latest(spark: SparkSession, base: str, as_of: dt.datetime = H.DEFAULT_AS_OF,
                   root: str | None = None) -> DataFrame:
    """Publish the open months into history (final bills replace estimates) and update the marker.

    ``root`` is the folder that holds ``history`` and ``marker``; without it a new history is started.
    """
    stages = BillStages(spark, base)
    months = scopes.scope_months(spark, "open", as_of, stages.files, stages.items)
    root = root or scratch_path(spark, "history")
    return H.publish_scope(spark, stages.resolved(months), months, f"{root}/history", f"{root}/marker")


def restate_changed_months(spark: SparkSession, base: str, published_at: dt.datetime = PUBLISHED_AT,
                           as_of: dt.datetime = H.DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """Find published bills that later deliveries have made out of date, and republish only their months.

    Late bills replace estimates, and tags that first appear in a later bill
    flow back to earlier months. Returns every bill with what changed (see
    ``history.changed_bills``). ``root`` is the folder that holds ``history``
    and ``marker``; without it a history of the deliveries made by
    ``published_at`` is published first.
    """
    if root is None:
        root = scratch_path(spark, "history")
        rebuild_history(spark, base, published_at, root)
    resolved = stash(BillStages(spark, base, as_of=as_of).resolved(), "resolved")
    published = H.read_history(spark, f"{root}/history", H.history_schema(resolved))
    changes = stash(H.changed_bills(published, resolved), "changed_bills")
    months = [row.bill_month for row in changes.where("status != 'same'").select("bill_month").distinct().collect()]
    H.publish_scope(spark, resolved, months, f"{root}/history", f"{root}/marker")
    return changes


def merge_history(spark: SparkSession, base: str, first_month: str = "2016-01",
                  last_month: str = "2017-12") -> DataFrame:
    """Final bills of a range of months stacked, exported as CSV with minimal quoting."""
    merged = stash(BillStages(spark, base).finals(first_month, last_month), "merged_versions")
    H.export_history_csv(merged, scratch_path(spark, "merged_history"))
    return merged


def estimate_vs_final_delta(spark: SparkSession, base: str) -> DataFrame:
    """Estimated against final allocated cost per project for bills with both versions."""
    stages = BillStages(spark, base)
    pairs = V.latest_versions(stages.estimated_flags).where(
        F.col("final_file_id").isNotNull() & F.col("estimated_file_id").isNotNull())
    return reports.estimate_vs_final_delta(stages.versions, pairs)


def month_over_month_change(spark: SparkSession, base: str) -> DataFrame:
    """Each project's cost against the previous month, over the resolved history."""
    return reports.month_over_month_change(BillStages(spark, base).resolved())


def scan_month_scope(spark: SparkSession, base: str, as_of: dt.datetime = H.DEFAULT_AS_OF,
                     scope_names=("latest", "last", "all", "open", "2017-10..2017-12", "trailing 2")) -> DataFrame:
    """Months covered by each named scope at ``as_of``."""
    stages = BillStages(spark, base)
    rows = [(name, m) for name in scope_names
            for m in scopes.scope_months(spark, name, as_of, stages.files, stages.items)]
    return spark.createDataFrame(rows, "scope string, bill_month string")


def missing_bill_months(spark: SparkSession, base: str, as_of: dt.datetime = H.DEFAULT_AS_OF) -> DataFrame:
    """Per payer and month: missing, estimated or final, as of a reference time."""
    stages = BillStages(spark, base)
    visible = stages.files.where(F.col("delivered_at") <= ntz_literal(as_of))
    latest = (visible.groupBy("payer_account_id", "bill_month")
              .agg(F.max_by("file_id", F.struct("delivered_at", "file_id")).alias("file_id"),
                   F.max("delivered_at").alias("latest_delivered_at")))
    flags = (stages.items.join(latest.select("file_id"), "file_id", "left_semi")
             .groupBy("file_id").agg(F.bool_or(F.col("invoice_id") == V.ESTIMATED_INVOICE).alias("est")))
    now = f"{as_of.year:04d}-{as_of.month:02d}-01"
    calendar = (visible.groupBy("payer_account_id").agg(F.min("bill_month").alias("first"))
                .select("payer_account_id", F.explode(F.sequence(
                    F.to_date(F.concat("first", F.lit("-01"))), F.lit(now).cast("date"),
                    F.expr("INTERVAL 1 MONTH"))).alias("d"))
                .select("payer_account_id", F.date_format("d", "yyyy-MM").alias("bill_month")))
    joined = (calendar.join(latest, ["payer_account_id", "bill_month"], "left")
              .join(flags, "file_id", "left"))
    status = (F.when(F.col("file_id").isNull(), F.lit("missing"))
              .when(F.coalesce(F.col("est"), F.lit(False)), F.lit("estimated")).otherwise(F.lit("final")))
    return joined.select("payer_account_id", "bill_month", status.alias("status"),
                         F.col("latest_delivered_at").cast("timestamp_ntz").alias("latest_delivered_at"))


def export_month_csv(spark: SparkSession, base: str) -> DataFrame:
    """Export each allocated month as fully quoted CSV; report rows and total cost read back."""
    allocated = BillStages(spark, base).allocated
    out = scratch_path(spark, "month_csv")
    export_allocated_csv(allocated, out)
    back = read_csv(spark, out, published_schema_with_month())
    return back.groupBy("bill_month").agg(F.count(F.lit(1)).alias("rows_written"),
                                          exact_sum(F.col("TotalCost")).alias("total_cost"))


def export_allocated_csv(allocated: DataFrame, out: str) -> None:
    """One CSV folder per bill month, provider column names in the published order."""
    named = allocated.select("bill_month", *[F.col(c).alias(p) for p, c, _ in ALLOCATED_PUBLISHED])
    write_quoted_csv(named, out, partition_by=["bill_month"])


def published_schema_with_month():
    schema = published_schema()
    return schema.add("bill_month", "string")


def append_bill_exports(spark: SparkSession, base: str, months: list[str] | None = None) -> DataFrame:
    """Read exported monthly CSV files with the declared schema and append them to a table."""
    allocated = BillStages(spark, base).allocated
    root = scratch_path(spark, "exports")
    export_allocated_csv(allocated, f"{root}/csv")
    back = read_csv(spark, f"{root}/csv", published_schema_with_month())
    if months:
        back = back.where(F.col("bill_month").isin(*months))
    rows = back.select(*[F.col(p).alias(c) for p, c, _ in ALLOCATED_PUBLISHED])
    rows.write.mode("append").parquet(f"{root}/table")
    return spark.read.schema(rows.schema).parquet(f"{root}/table").select(*PUBLISHED_COLUMNS)


def billing_refresh(spark: SparkSession, base: str) -> DataFrame:
    """The whole scheduled run for the open months into a fresh warehouse folder."""
    from costweave.plans.refresh import billing_refresh as run
    return run(spark, base, scratch_path(spark, "warehouse"))
