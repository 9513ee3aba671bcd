"""Helpers the document operators share: words, hashed folds, Arrow mapping and joins on uneven keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from costweave.session import scratch_path

# White space that separates words, as a Java and SQL pattern. Python's
# ``bytes.split()`` splits at exactly these bytes.
BLANKS = r"[\x20\x09-\x0D]+"

# Size of the record batches handed to Python.
BATCH_BYTES = "16m"


def words(text: bytes | None) -> list[bytes]:
    """The white-space separated words of a UTF-8 text with A-Z lower-cased; none for NULL."""
    return text.lower().split() if text else []


def hashed(tokens: list[bytes]) -> np.ndarray:
    """64-bit hashes of a word list."""
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def fold(doc_id: Column, folds: int) -> Column:
    """The fold (0 to ``folds`` - 1) a document belongs to, from its id alone; a NULL id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def map_arrow(df: DataFrame, rows: Callable[[pa.RecordBatch], Iterator[dict]], schema: str) -> DataFrame:
    """Apply ``rows`` (one record batch to column dictionaries) to every batch; ``schema`` is the result's DDL.

    Batches are kept to ``BATCH_BYTES``, so that long texts don't fill a worker's memory.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)

    def run(batches):
        for batch in batches:
            for columns in rows(batch):
                yield pa.RecordBatch.from_pydict(columns)
        pa.default_memory_pool().release_unused()
    return df.mapInArrow(run, schema)


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Rewritten:
    """A table that every step of a loop stores anew.

    Once it stands, the step's shuffle files and the folder of the step before are deleted, so that the disk in use
    does not grow with the number of steps.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name, self.folder = spark, name, None

    def store(self, df: DataFrame) -> DataFrame:
        """Store this step's table, which may be computed from the last one, and return it as read from storage."""
        before, self.folder = self.folder, scratch_path(self.spark, self.name)
        cleanup = self.spark.conf.get(SHUFFLE_CLEANUP)
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(self.folder)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, cleanup)
        if before:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        return self.spark.read.schema(df.schema).parquet(self.folder)


def hot_keys(df: DataFrame, key: str, share: int = 200) -> list:
    """Keys that hold more than 1/``share`` of the rows: fewer than ``share`` values, however large the table."""
    heavy = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") * share > df.count())
    return [row[0] for row in heavy.select(key).collect()]


def spread_join(rows: DataFrame, table: DataFrame, key: str, how: str = "inner", copies: int = 32) -> DataFrame:
    """Join ``rows`` to ``table`` on ``key`` when a few keys may hold a large share of ``rows``.

    Rows of such keys are dealt over ``copies`` tasks and the matching rows of
    ``table`` (few per key) are repeated for each; all other keys join as
    usual. ``rows`` is read twice, so it should be a stored table. ``how`` is
    ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    hot = hot_keys(rows, key)
    if not hot:
        return rows.join(table, key, how)
    is_hot = F.col(key).isin(*hot)
    dealt = rows.withColumn("_deal", F.when(is_hot, F.pmod(F.xxhash64(*rows.columns), F.lit(copies))).otherwise(0))
    repeated = table.withColumn("_deal", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(copies - 1)))
                                                   .otherwise(F.array(F.lit(0)))))
    return dealt.join(repeated.withColumn("_deal", F.col("_deal").cast("long")), [key, "_deal"], how).drop("_deal")
