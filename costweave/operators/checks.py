"""Validation of delivered bill lines.

Each failed check is one row (file_id, line_no, check), so bad lines can be
set aside in a quarantine table while the bill itself stays unchanged.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.functions.timefmt import month_start, parse_usage_ts
from costweave.session import stash

BAD_DATE, END_BEFORE_START, NO_COST, EARLY_USAGE, REPEAT = (
    "bad_date", "end_before_start", "no_cost", "early_usage", "repeat")


def line_checks(items: DataFrame, files: DataFrame) -> DataFrame:
    """Failed checks of every line of every delivery.

    LineItem rows: unparseable dates, end before start, missing cost, usage
    starting before the file's bill month. Every row: an exact repeat of an
    earlier line of the same file (all columns but ``line_no`` equal, NULLs
    equal); the first copy is never reported.

    Repeats are found without a window over the content: a window would put a
    large group of copies into one task. Lines are first counted by a hash of
    their content, so only hashes are shuffled; the few lines that share one
    are then compared in full. Both aggregations are partial per task, so
    copies combine before the shuffle.
    """
    start = parse_usage_ts(F.col("usage_start_date"))
    end = parse_usage_ts(F.col("usage_end_date"))
    is_item = F.col("record_type") == "LineItem"
    checks = F.array(
        F.when(is_item & (start.isNull() | end.isNull()), F.lit(BAD_DATE)),
        F.when(is_item & (end < start), F.lit(END_BEFORE_START)),
        F.when(is_item & F.col("unblended_cost").isNull(), F.lit(NO_COST)),
        F.when(is_item & (start < month_start(F.col("bill_month")).cast("timestamp_ntz")), F.lit(EARLY_USAGE)),
    )
    failed = (items.join(files.select("file_id", "bill_month"), "file_id", "left")
              .select("file_id", "line_no", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("check")))
    return failed.unionByName(repeats(items).select("file_id", "line_no", F.lit(REPEAT).alias("check")))


def repeats(items: DataFrame) -> DataFrame:
    """Lines that equal an earlier line of their file in every column but ``line_no``."""
    content = [c for c in items.columns if c != "line_no"]
    hashed = items.withColumn("_hash", F.xxhash64(*content))
    # Stored, so the planner sees how few they are and leaves the bill where it is.
    shared = stash(hashed.groupBy("_hash").count().where("count > 1").select("_hash"), "shared_hashes")
    alike = stash(hashed.join(shared, "_hash", "left_semi").drop("_hash"), "alike_lines")
    first = (alike.groupBy(*content).agg(F.min("line_no").alias("_first"), F.count(F.lit(1)).alias("_n"))
             .where(F.col("_n") > 1).select(*[F.col(c).alias(f"_g_{c}") for c in content], "_first"))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_g_{c}")) for c in content))
    return alike.join(first, same).where(F.col("line_no") > F.col("_first")).select(*items.columns)


def write_quarantine(failed: DataFrame, items: DataFrame, path: str) -> None:
    """Store the failed lines with their checks, leaving the bill untouched."""
    per_line = failed.groupBy("file_id", "line_no").agg(F.sort_array(F.collect_set("check")).alias("checks"))
    items.join(per_line, ["file_id", "line_no"], "inner").write.mode("overwrite").parquet(path)
