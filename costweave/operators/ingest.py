"""Turn delivered bill lines into the normalised bill.

The raw table has one row per line of a delivered bill file. Normalising keeps
the charge lines of each file's current delivery, numbers them, aligns the
user tag columns with the file's header, cleans the project tag and parses
the usage timestamps. Everything here is a narrow transformation plus one
join with the (small, per-delivery) file table, so the bill itself is never
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.functions.text import NA_TOKENS, clean_tag, null_if_na
from costweave.functions.timefmt import parse_usage_ts
from costweave.schemas import DEFAULT_PROJECT, NORMALIZED_COLUMNS, USER_TAGS

CHARGE_TYPES = ("LineItem", "Rounding")

# line_seq puts every LineItem row before every Rounding row of a delivery and
# keeps line order inside each group: the record-type rank sits above bit 40.
RANK_SHIFT = 1 << 40

TEXT_COLUMNS = [
    "invoice_id", "payer_account_id", "linked_account_id", "record_id", "product_name", "rate_id",
    "subscription_id", "pricing_plan_id", "usage_type", "operation", "availability_zone",
    "reserved_instance", "item_description", "resource_id",
]


def line_seq(record_type: Column, line_no: Column, types=CHARGE_TYPES) -> Column:
    """Order key of a charge line inside its delivery."""
    rank = F.lit(0)
    for i, kind in enumerate(types[1:], start=1):
        rank = F.when(record_type == kind, F.lit(i)).otherwise(rank)
    return (rank.cast("bigint") * F.lit(RANK_SHIFT) + line_no).cast("bigint")


def filter_record_types(items: DataFrame, types=CHARGE_TYPES) -> DataFrame:
    """Keep charge lines (LineItem, then Rounding) and add their ``line_seq``; totals are dropped."""
    return (items.where(F.col("record_type").isin(*types))
            .withColumn("line_seq", line_seq(F.col("record_type"), F.col("line_no"), types)))


def declared_flag(column: str) -> str:
    """Name of the per-file flag telling whether the header declares a user tag column."""
    return f"has_{column}"


def with_headers(items: DataFrame, files: DataFrame, extra=()) -> DataFrame:
    """Attach each line's header flags (and ``extra`` file columns) by ``file_id``.

    The flags (one per user tag: is it in the file's header?) are computed on
    the file table, which has one row per delivery, so lines carry booleans
    instead of the header list. The planner broadcasts the file table from its
    measured size.
    """
    flagged = with_header_flags(files.select("file_id", "header_columns", *extra)).drop("header_columns")
    return items.join(flagged, "file_id", "inner")


def with_header_flags(rows: DataFrame) -> DataFrame:
    """Add one flag per user tag column: is it among the row's ``header_columns``?"""
    return rows.select("*", *[F.array_contains(F.col("header_columns"), header).alias(declared_flag(column))
                              for header, column in USER_TAGS])


def align_tag_columns(items: DataFrame, default_project: str = DEFAULT_PROJECT) -> DataFrame:
    """Give every line all user tag columns, as its file's header declares them.

    A tag missing from the header is NULL, except that a missing project
    column takes ``default_project``. Values of declared tags are unchanged.
    Needs the header flags on each row (see ``with_headers``).
    """
    out = items
    for _, column in USER_TAGS:
        declared = F.col(declared_flag(column))
        fill = F.lit(default_project) if column == "user_project" else F.lit(None).cast("string")
        out = out.withColumn(column, F.when(declared, F.col(column)).otherwise(fill))
    return out


def project_tag(user_project: Column, declared: Column, default_project: str = DEFAULT_PROJECT,
                tokens=NA_TOKENS) -> Column:
    """Cleaned project tag, or the default project when the file has no project column."""
    return F.when(declared, clean_tag(user_project, tokens)).otherwise(F.lit(default_project))


def normalize_lines(items: DataFrame, default_project: str = DEFAULT_PROJECT, tokens=NA_TOKENS) -> DataFrame:
    """Normalise charge lines that already carry ``bill_month`` and the header flags.

    Text cells equal to an NA token become NULL, the project tag is trimmed
    before that test, tag columns follow the header, timestamps are parsed.
    """
    tags = {column: F.when(F.col(declared_flag(column)), null_if_na(F.col(column), tokens))
            for _, column in USER_TAGS if column != "user_project"}
    out = filter_record_types(items).select(
        "bill_month", "file_id", "line_no", "line_seq",
        *[null_if_na(F.col(c), tokens).alias(c) for c in TEXT_COLUMNS[:13]],
        parse_usage_ts(F.col("usage_start_date")).alias("usage_start"),
        parse_usage_ts(F.col("usage_end_date")).alias("usage_end"),
        "usage_quantity", "blended_rate", "blended_cost", "unblended_rate", "unblended_cost",
        null_if_na(F.col("resource_id"), tokens).alias("resource_id"),
        project_tag(F.col("user_project"), F.col(declared_flag("user_project")),
                    default_project, tokens).alias("project"),
        tags["user_name"].alias("tag_name"),
        tags["user_bill"].alias("tag_bill"),
        tags["user_billtag"].alias("tag_billtag"),
        tags["user_division"].alias("tag_division"),
        tags["user_customer"].alias("tag_customer"),
    )
    return out.select(*NORMALIZED_COLUMNS)


def normalize_bills(items: DataFrame, current_files: DataFrame,
                    default_project: str = DEFAULT_PROJECT) -> DataFrame:
    """The normalised bill: charge lines of each bill file's current delivery.

    ``current_files`` holds one row per current delivery with ``file_id``,
    ``bill_month`` and ``header_columns``; lines of other deliveries drop out
    in the join.
    """
    lines = with_headers(items, current_files, extra=["bill_month"])
    return normalize_lines(lines, default_project)


def write_by_month(df: DataFrame, path: str) -> None:
    """Write a bill partitioned by ``bill_month``, replacing only the months present."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bill_month").parquet(path))
