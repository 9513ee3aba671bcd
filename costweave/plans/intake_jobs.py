"""Jobs that take in what the provider and the finance team deliver as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.operators import ingest
from costweave.schemas import NORMALIZED_COLUMNS
from costweave.sources import tables, tag_lists, zipped


def ingest_archives(spark: SparkSession, folder: str, files: DataFrame, path: str) -> DataFrame:
    """Load the current deliveries of zipped bills under ``folder`` into the normalised bill at ``path``, month by month.

    Each archive lies in a folder named by its delivery's ``file_id``;
    ``files`` says which deliveries there are (``file_id``, ``file_name``,
    ``delivered_at``, ``bill_month``). All archives are read before the first
    month is written, so an unreadable one publishes nothing.
    """
    current = tables.current_deliveries(files).select("file_id", "bill_month")
    archives = zipped.list_archives(spark, folder).withColumn("file_id", F.element_at(F.split("path", "/"), -2).try_cast("long"))
    lines = zipped.to_bill_items(zipped.read_archives(archives.join(current, "file_id")))
    bill = ingest.normalize_lines(ingest.with_header_flags(lines))
    ingest.write_by_month(bill, path)
    return spark.read.schema(bill.schema).parquet(path).select(*NORMALIZED_COLUMNS)


def tag_lines_in_effect(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the hand-kept lists in ``folder`` that decide a project or an override."""
    return tag_lists.lines_in_effect(tag_lists.cost_tag_list(spark, folder), tag_lists.override_list(spark, folder))
