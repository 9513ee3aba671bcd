"""Load the hand-kept CSV lists of cost tags and resource overrides.

The first line of a key counts, so every record keeps its position in the
file. Each list is one headed CSV file; values may hold line breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.functions.text import null_if_na
from costweave.sources.csv_io import READ_OPTIONS

COST_TAGS = {"user:Project": "project", "ProjectGroup": "project_group", "CostDivision": "cost_division"}
OVERRIDES = {"ResourceId": "resource_id", "Project": "project"}


def read_list(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """The records of a list as ``line_no`` (from 1) and ``columns``, which maps headers to names.

    Empty fields and NA tokens are NULL; white space and case are kept. A file
    whose values may hold line breaks is read by one task, which numbers its
    records in order.
    """
    rows = spark.read.options(**{**READ_OPTIONS, "nullValue": ""}).csv(path)
    values = [null_if_na(F.col(f"`{header}`")).alias(name) for header, name in columns.items()]
    return rows.select((F.monotonically_increasing_id() + 1).alias("line_no"), *values)


def cost_tag_list(spark: SparkSession, folder: str) -> DataFrame:
    """The project hierarchy in ``cost_tags.csv``."""
    return read_list(spark, f"{folder}/cost_tags.csv", COST_TAGS)


def override_list(spark: SparkSession, folder: str) -> DataFrame:
    """The resource overrides in ``resource_overrides.csv``."""
    return read_list(spark, f"{folder}/resource_overrides.csv", OVERRIDES)


def lines_in_effect(cost_tags: DataFrame, overrides: DataFrame) -> DataFrame:
    """All lines of both lists, with ``in_effect`` for those that decide a key.

    That is a project's first line among the cost tags, and a resource's first
    line with a project among the overrides.
    """
    def marked(lines: DataFrame, name: str, key: str) -> DataFrame:
        usable = F.col(key).isNotNull() & F.col("project").isNotNull()
        first = lines.where(usable).groupBy(key).agg(F.min("line_no").alias("line_no")).select("line_no", F.lit(True).alias("first"))
        columns = [F.col(c) if c in lines.columns else F.lit(None).cast("string").alias(c)
                   for c in ("resource_id", "project", "project_group", "cost_division")]
        return lines.join(first, "line_no", "left").select(F.lit(name).alias("list"), F.col("line_no").alias("line_pos"), *columns,
                                                          F.coalesce("first", F.lit(False)).alias("in_effect"))
    return marked(cost_tags, "cost_tags", "project").unionByName(marked(overrides, "resource_overrides", "resource_id"))
