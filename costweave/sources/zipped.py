"""Read provider bill archives: zipped, headed CSV files, one archive per delivered bill.

Spark's CSV reader cannot open zip archives. Spark lists the archives, and its
tasks open them in place: one task reads the list of members, then every member
is a task of its own that streams through it, so no task holds an archive or a
member. Columns are matched by header name, never by position (headers differ
between months), and every value stays text until ``to_bill_items`` casts it.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import csv as pacsv
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costweave.session import stash

# Provider header -> raw table column, in the provider's order.
PROVIDER_COLUMNS = [
    ("InvoiceID", "invoice_id"), ("PayerAccountId", "payer_account_id"),
    ("LinkedAccountId", "linked_account_id"), ("RecordType", "record_type"), ("RecordId", "record_id"),
    ("ProductName", "product_name"), ("RateId", "rate_id"), ("SubscriptionId", "subscription_id"),
    ("PricingPlanId", "pricing_plan_id"), ("UsageType", "usage_type"), ("Operation", "operation"),
    ("AvailabilityZone", "availability_zone"), ("ReservedInstance", "reserved_instance"),
    ("ItemDescription", "item_description"), ("UsageStartDate", "usage_start_date"),
    ("UsageEndDate", "usage_end_date"), ("UsageQuantity", "usage_quantity"), ("BlendedRate", "blended_rate"),
    ("BlendedCost", "blended_cost"), ("UnBlendedRate", "unblended_rate"), ("UnBlendedCost", "unblended_cost"),
    ("ResourceId", "resource_id"), ("user:Project", "user_project"), ("user:Name", "user_name"),
    ("user:Bill", "user_bill"), ("user:billTag", "user_billtag"), ("user:Division", "user_division"),
    ("user:Customer", "user_customer"),
]
NUMERIC = ["usage_quantity", "blended_rate", "blended_cost", "unblended_rate", "unblended_cost"]
TEXT = ", ".join(f"{c} string" for _, c in PROVIDER_COLUMNS)


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark names it, and the path in it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


@contextmanager
def _archive(path: str) -> Iterator[zipfile.ZipFile]:
    files, name = storage(path)
    with files.open_input_file(name) as stream, zipfile.ZipFile(stream) as archive:
        yield archive


def _members(batches):
    """The CSV members of each archive in name order, with their headers; other members and empty ones are skipped."""
    for batch in batches:
        found = []
        for path in batch.column("path").to_pylist():
            with _archive(path) as archive:
                names = sorted(info.filename for info in archive.infolist() if info.filename.endswith(".csv") and info.file_size)
                for part, name in enumerate(names):
                    with archive.open(name) as member:
                        header = next(csv.reader(io.TextIOWrapper(member, "utf-8-sig", newline="")))
                    found.append({"path": path, "part": part, "member": name, "header_columns": header})
        yield pa.RecordBatch.from_pylist(found, MEMBER)


MEMBER = pa.schema([("path", pa.string()), ("part", pa.int32()), ("member", pa.string()), ("header_columns", pa.list_(pa.string()))])


def _lines(batches):
    """All records of the members as text, numbered from 1 in each; an unreadable member is an error."""
    rename = dict(PROVIDER_COLUMNS)
    as_text = pacsv.ConvertOptions(include_columns=list(rename), include_missing_columns=True, column_types=dict.fromkeys(rename, pa.string()),
                                   null_values=[""], strings_can_be_null=True)
    for batch in batches:
        for path, part, name in zip(*(batch.column(c).to_pylist() for c in ("path", "part", "member")), strict=True):
            with _archive(path) as archive, archive.open(name) as member:
                at = 0
                for rows in pacsv.open_csv(member, parse_options=pacsv.ParseOptions(newlines_in_values=True), convert_options=as_text):
                    places = [pa.array([path] * len(rows)), pa.array([part] * len(rows), pa.int32()),
                              pa.array(range(at + 1, at + len(rows) + 1), pa.int64())]
                    yield pa.RecordBatch.from_arrays([*places, *rows.columns], ["path", "part", "position", *rename.values()])
                    at += len(rows)


def list_archives(spark: SparkSession, folder: str, prefix: str = "") -> DataFrame:
    """``path`` and ``file_name`` of every ``<prefix>*.csv.zip`` archive under ``folder``, at any depth."""
    found = (spark.read.format("binaryFile").option("pathGlobFilter", f"{prefix}*.csv.zip").option("recursiveFileLookup", "true")
             .load(folder))
    return found.select("path", F.element_at(F.split("path", "/"), -1).alias("file_name"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Every line of the archives at ``path``, as text, with its ``line_no`` and ``header_columns``.

    ``line_no`` counts all records of an archive from 1 and runs on across its
    members; headers don't count. Empty fields are NULL. The lines are
    stored once read, so an unreadable archive stops the run here.
    """
    members = archives.select("path").mapInArrow(_members, "path string, part int, member string, header_columns array<string>")
    members = stash(members, "archive_members")
    # By range and with a given count, every member is a task of its own: by hash, small partitions would be put together.
    dealt = members.repartitionByRange(max(1, members.count()), "path", "part")
    lines = stash(dealt.mapInArrow(_lines, f"path string, part int, position long, {TEXT}"), "archive_lines")
    sizes = lines.groupBy("path", "part").agg(F.max("position").alias("size"))
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("path", "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    headers = members.groupBy("path").agg(F.min_by("header_columns", "part").alias("header_columns"))
    # Stored, so the planner sees how small it is and leaves the lines where they are.
    places = stash(starts.join(archives, "path").join(headers, "path"), "archive_places")
    placed = lines.join(places, ["path", "part"])
    return placed.select(*archives.columns, (F.col("start") + F.col("position")).alias("line_no"), "header_columns",
                         *[c for _, c in PROVIDER_COLUMNS])


def scan_zipped_bills(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """Every line of every ``<prefix>*.csv.zip`` archive under ``folder``, as text, with its line number."""
    return read_archives(list_archives(spark, folder, prefix)).drop("path")


def to_bill_items(raw: DataFrame) -> DataFrame:
    """Typed raw bill lines: numbers cast to double, all else text."""
    return raw.select(*[F.col(c).try_cast("double").alias(c) if c in NUMERIC else F.col(c) for c in raw.columns])
