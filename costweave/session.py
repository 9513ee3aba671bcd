"""Session settings the jobs rely on, and the shared work folder.

The jobs are written for a large cluster: adaptive execution re-plans joins
at runtime (a small aggregated side becomes a broadcast once its real size is
known) and splits skewed shuffle partitions, which matters because one
storage bucket can carry a large share of all bill lines.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings applied by ``tune``. They can all be changed on a live
# session, so a job can set them even when it did not build the session.
RUNTIME_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "10MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10MB",
    # A task sorts the lines it reads when it writes them month by month, so its
    # memory follows the size of a scan task, whatever the size of the table.
    "spark.sql.files.maxPartitionBytes": "16MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
    # Whole-stage code for the long classification CASE chains grows past the
    # size the JIT compiles; above this limit Spark compiles per operator instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def tune(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs assume."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "costweave",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Build (or reuse) a session with the UI off and the runtime settings applied."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return tune(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and cut lineage there. The folder must be
    on storage every executor can reach, so it is never guessed: a session
    without the setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/costweave/{name}-{uuid.uuid4().hex[:12]}"


def stash(df, name: str, partition_by: list[str] | None = None):
    """Write ``df`` as Parquet under the checkpoint root and return the stored table.

    Used where several branches of a plan read the same intermediate result:
    without it Spark recomputes the intermediate once per branch (exchange
    reuse fails as soon as the branches prune different columns). The stored
    table also cuts the lineage, so a lost executor only recomputes from it.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
