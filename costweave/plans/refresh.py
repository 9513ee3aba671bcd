"""The scheduled run: from delivered bill files to the published history of the open months.

Steps, all months of the scope in one plan each:

1. pick the months of the scope (``open`` by default) at the reference time;
2. normalise the current deliveries of those months and store them per month;
3. repair project tags, seeded from the stored traced month after the scope
   when one exists, and store the traced bill per month;
4. write each month's project map;
5. allocate every delivery and write estimated and final outputs;
6. resolve one version per bill and replace those months in history, then
   update the freshness marker.

Every output is written whole to its own folder before the history is
switched to the new months at once, so a failed run publishes nothing
half-written and a rerun changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.operators import allocate as A
from costweave.operators import ingest, reports, scopes
from costweave.operators import versions as V
from costweave.plans import history as H
from costweave.plans.inputs import BillStages
from costweave.schemas import NORMALIZED_COLUMNS


def _stored(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def stored_seed(spark: SparkSession, traced_path: str, month: str, schema) -> DataFrame | None:
    """The stored traced bill of ``month``, if an earlier run stored it."""
    try:
        seed = spark.read.schema(schema).parquet(traced_path).where(F.col("bill_month") == month)
        return seed if seed.limit(1).count() else None
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def billing_refresh(spark: SparkSession, base: str, warehouse: str, scope: str = "open",
                    as_of: dt.datetime = H.DEFAULT_AS_OF) -> DataFrame:
    """Run the whole refresh into ``warehouse`` and return the history table after it."""
    probe = BillStages(spark, base, as_of=as_of)
    months = scopes.scope_months(spark, scope, as_of, probe.files, probe.items)
    if not months:
        return H.read_history(spark, f"{warehouse}/history", H.history_schema(probe.versions))
    after = scopes._shift(max(months), 1)
    seed = stored_seed(spark, f"{warehouse}/traced", after, probe.normalized.schema)
    stages = BillStages(spark, base, as_of=as_of, months=months, seed=seed)

    ingest.write_by_month(stages.normalized, f"{warehouse}/normalized")
    normalized = _stored(spark, f"{warehouse}/normalized", stages.normalized).where(
        F.col("bill_month").isin(*months))
    stages.__dict__["normalized"] = normalized

    ingest.write_by_month(stages.traced.select(*NORMALIZED_COLUMNS), f"{warehouse}/traced")
    traced = _stored(spark, f"{warehouse}/traced", stages.traced).where(F.col("bill_month").isin(*months))

    tag_map = A.cost_tag_map(stages.cost_tags)
    month_tags = reports.month_cost_tags(reports.distinct_projects(traced), tag_map)
    (month_tags.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bill_month").parquet(f"{warehouse}/month_cost_tags"))

    versions = stages.versions
    (versions.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("is_estimated", "bill_month").parquet(f"{warehouse}/allocated"))
    stored_versions = _stored(spark, f"{warehouse}/allocated", versions).where(F.col("bill_month").isin(*months))

    resolved = V.resolve_bill_versions(stored_versions, stages.estimated_flags)
    return H.publish_scope(spark, resolved, months, f"{warehouse}/history", f"{warehouse}/marker")
