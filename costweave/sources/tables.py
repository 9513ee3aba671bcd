"""Read the engine's input tables from a folder of Parquet files.

Each table is one Parquet dataset named ``<name>.parquet`` under a base
folder (a local path or any Hadoop-compatible URI). Reads are lazy, so
Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costweave.functions.timefmt import month_of_file


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def read_or_empty(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one where nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def bill_files(spark: SparkSession, base: str) -> DataFrame:
    """Delivered bill files with their ``bill_month`` parsed from the file name."""
    return read_table(spark, base, "bill_files").withColumn("bill_month", month_of_file(F.col("file_name")))


def current_deliveries(files: DataFrame) -> DataFrame:
    """The latest delivery of each bill file name; earlier deliveries are superseded.

    ``files`` is the (small, per-delivery) file table. Ties on ``delivered_at``
    go to the larger ``file_id`` so the choice is deterministic.
    """
    latest = (files.groupBy("file_name")
              .agg(F.max_by("file_id", F.struct("delivered_at", "file_id")).alias("file_id")))
    return files.join(latest, ["file_name", "file_id"], "left_semi")
