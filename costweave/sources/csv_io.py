"""Headed CSV export and import with a declared schema.

Exports quote every field and double quotes inside values. Leading and
trailing spaces are kept (the writer trims them by default, which would
change tag keys such as ' ledger'). NULL is written as the marker ``\\N``
and empty text as a quoted empty string, so the two stay apart on read back
(a fully quoted file cannot otherwise tell them apart). Files are compressed
with gzip, as bill text repeats itself; CSV readers open them as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NULL_MARKER = "\\N"

WRITE_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
}

# Partitions (such as months) that a task writes at once, each to an open file of its own. Lines then
# need no sorting by partition; only those of further partitions are sorted.
OPEN_FILES = 128
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "mode": "FAILFAST",
    # Values may hold line breaks; each exported part file is then read by one task.
    "multiLine": "true",
    "enforceSchema": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_quoted_csv(df: DataFrame, path: str, partition_by: list[str] | None = None,
                     minimal_quoting: bool = False) -> None:
    """Write ``df`` as headed CSV; every field is quoted unless ``minimal_quoting``.

    Lines go straight to the file of their partition, so a task's memory does not follow the number of lines it reads.
    """
    opts = dict(WRITE_OPTIONS)
    if minimal_quoting:
        opts["quoteAll"] = "false"
    writer = df.write.mode("overwrite").options(**opts)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    conf = df.sparkSession.conf
    before = conf.get(OPEN_FILES_SETTING)
    conf.set(OPEN_FILES_SETTING, str(OPEN_FILES))
    try:
        writer.csv(path)
    finally:
        conf.set(OPEN_FILES_SETTING, before)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV with a declared schema; headers must match it by name."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
