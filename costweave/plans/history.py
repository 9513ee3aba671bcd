"""The published history table and its freshness marker.

History holds one resolved version per bill. Every publication writes the
months it changes to a run folder of their own (``data/run=<id>/bill_month=<month>``)
and then adds one small file to ``snapshots``, which says for every month which
run it is read from. Readers follow the newest snapshot, so all months of a
publication appear at once: a run stopped at any point leaves the history as
it was, and months that did not change are never written again. Older
snapshots and their folders stay until storage rules expire them. One
publication may run at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costweave.functions.money import exact_sum
from costweave.operators.versions import BILL_KEY
from costweave.schemas import VERSION_COLUMNS
from costweave.sources.csv_io import write_quoted_csv
from costweave.sources.tables import read_or_empty

SNAPSHOT = T.StructType([T.StructField("snapshot", T.LongType()), T.StructField("bill_month", T.StringType()),
                         T.StructField("run", T.StringType())])

DEFAULT_AS_OF = dt.datetime(2017, 12, 21, 6, 0, 0)


def history_schema(df: DataFrame):
    return df.select(*VERSION_COLUMNS).schema


def _current_snapshot(spark: SparkSession, path: str) -> tuple[int, dict[str, str]]:
    """Number of the newest snapshot (0 if none) and the run that each of its months is read from."""
    rows = read_or_empty(spark, f"{path}/snapshots", SNAPSHOT)
    newest = rows.agg(F.max("snapshot")).first()[0] or 0
    runs = rows.where((F.col("snapshot") == newest) & F.col("run").isNotNull())
    return newest, {row.bill_month: row.run for row in runs.collect()}


def read_history(spark: SparkSession, path: str, schema) -> DataFrame:
    """The history table as last published (empty when it has never been)."""
    return _read_runs(spark, path, schema, _current_snapshot(spark, path)[1])


def _read_runs(spark: SparkSession, path: str, schema, runs: dict[str, str]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], schema).select(*VERSION_COLUMNS)
    folders = [f"{path}/data/run={run}/bill_month={month}" for month, run in sorted(runs.items())]
    stored = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
    return spark.read.schema(stored).option("basePath", f"{path}/data").parquet(*folders).select(*VERSION_COLUMNS)


def _switch(spark: SparkSession, path: str, number: int, runs: dict[str, str]) -> None:
    """Publish a snapshot. Its rows are one file, which storage shows whole or not at all."""
    rows = [(number, month, run) for month, run in sorted(runs.items())] or [(number, None, None)]
    spark.createDataFrame(rows, SNAPSHOT).coalesce(1).write.mode("append").parquet(f"{path}/snapshots")


def replace_months(spark: SparkSession, resolved: DataFrame, months: list[str] | None, path: str) -> None:
    """Make the rows of ``resolved`` the only ones of ``months`` in the history at ``path``; other months stay.

    Months without new rows disappear. ``months`` None replaces the whole history.
    """
    number, runs = _current_snapshot(spark, path)
    run = uuid.uuid4().hex[:12]
    rows = resolved.select(*VERSION_COLUMNS)
    if months is not None:
        rows = rows.where(F.col("bill_month").isin(*months))
    rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run", "bill_month").parquet(f"{path}/data")
    new = (read_or_empty(spark, f"{path}/data/run={run}", history_schema(resolved)).select("bill_month").distinct().collect())
    kept = {month: old for month, old in runs.items() if months is not None and month not in months}
    _switch(spark, path, number + 1, kept | {row.bill_month: run for row in new})


def overwrite_history(resolved: DataFrame, path: str) -> None:
    """Replace the whole history with ``resolved``."""
    replace_months(resolved.sparkSession, resolved, None, path)


def estimated_view(history: DataFrame) -> DataFrame:
    """Rows of months still published from an estimate."""
    return history.where(F.col("is_estimated"))


def latest_bill_stop(history: DataFrame) -> DataFrame:
    """One row: the greatest bill stop and the smallest payer having it (no row if none)."""
    stops = history.where(F.col("bill_stop").isNotNull())
    top = stops.agg(F.max("bill_stop").alias("bill_stop"))
    return (stops.join(top, "bill_stop", "left_semi")
            .groupBy("bill_stop").agg(F.min("payer_account_id").alias("payer_account_id"))
            .select("payer_account_id", "bill_stop"))


def write_marker(history: DataFrame, path: str) -> DataFrame:
    """Overwrite the one-row freshness marker table and return it as stored."""
    marker = latest_bill_stop(history)
    marker.coalesce(1).write.mode("overwrite").parquet(path)
    return marker.sparkSession.read.schema(marker.schema).parquet(path)


def publish_scope(spark: SparkSession, resolved: DataFrame, months: list[str], history_path: str,
                  marker_path: str | None) -> DataFrame:
    """Publish the resolved rows of ``months`` and update the marker; return the history after the run."""
    schema = history_schema(resolved)
    if months:
        replace_months(spark, resolved, months, history_path)
    history = read_history(spark, history_path, schema)
    if marker_path:
        write_marker(history, marker_path)
    return history


def export_history_csv(df: DataFrame, path: str) -> None:
    """A headed CSV dataset with minimal quoting (one part per task, each with the header)."""
    write_quoted_csv(df, path, minimal_quoting=True)


def delete_where(spark: SparkSession, path: str, schema, predicate) -> int:
    """Delete the rows matching ``predicate`` (a Column) from the history at ``path``.

    Only months holding a matching row are written again; months whose rows
    all match disappear without a write. A NULL predicate keeps the row.
    Returns the number of months changed.
    """
    table = read_history(spark, path, schema)
    hit = F.coalesce(predicate, F.lit(False))
    months = [r.bill_month for r in table.where(hit).select("bill_month").distinct().collect()]
    if months:
        replace_months(spark, table.where(~hit), months, path)
    return len(months)


def changed_bills(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two histories: one row per bill of ``new`` with what changed since ``old``.

    ``status`` is the first that fits: ``new`` (``old`` lacks the bill),
    ``replaced`` (its lines come from another delivery), ``retagged`` (some
    line's project differs) or ``same``. ``retagged_lines`` and
    ``retagged_cost`` (unblended) cover the differing lines of retagged bills.
    Only lines of bills from the same delivery are compared one by one.
    """
    def deliveries(history: DataFrame, name: str) -> DataFrame:
        return history.groupBy(*BILL_KEY).agg(F.min("file_id").alias(name))

    bills = deliveries(new, "file_id").join(deliveries(old, "old_file_id"), BILL_KEY, "left")
    before = old.select("file_id", "line_no", F.col("project").alias("old_project"))
    retagged = (new.select(*BILL_KEY, "file_id", "line_no", "project", "unblended_cost").join(before, ["file_id", "line_no"])
                .where(~F.col("project").eqNullSafe(F.col("old_project"))).groupBy(*BILL_KEY)
                .agg(F.count("*").alias("retagged_lines"), exact_sum(F.col("unblended_cost")).alias("retagged_cost")))
    status = (F.when(F.col("old_file_id").isNull(), "new").when(F.col("old_file_id") != F.col("file_id"), "replaced")
              .when(F.col("retagged_lines") > 0, "retagged").otherwise("same"))
    return (bills.join(retagged, BILL_KEY, "left")
            .select(*BILL_KEY, status.alias("status"), F.coalesce("retagged_lines", F.lit(0).cast("long")).alias("retagged_lines"),
                    F.coalesce("retagged_cost", F.lit(0.0)).alias("retagged_cost")))
