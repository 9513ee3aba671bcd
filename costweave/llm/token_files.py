"""Token ids on disk: frequency-ranked, byte-aligned variable-length codes with separate control bytes.

A dataset is a folder with three Parquet tables. ``blocks`` holds the ids of
whole documents in ascending order of document id; ``ranks`` lists the token
ids from most to least frequent; ``parts`` says how many ids lie before each
part. In a block every id is written as its frequency rank: ranks below 256
take one byte of ``data``, others ``wide`` bytes (the rank, little-endian).
Bit k of a ``control`` byte says that the k-th id of its eight is wide, so a
256-row table turns a control byte into the places of eight ids at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costweave.llm.common import map_arrow
from costweave.llm.tokenizing import encoder
from costweave.session import stash

BLOCK_IDS = 1 << 20


def encode_ranks(ranks: np.ndarray, wide: int) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of ``ranks``; ranks of 256 and more take ``wide`` bytes."""
    is_wide = ranks > 255
    widths = np.where(is_wide, wide, 1)
    ends = np.cumsum(widths)
    start = ends - widths
    data = np.empty(int(ends[-1]) if len(ends) else 0, np.uint8)
    data[start] = ranks & 255
    for k in range(1, wide):
        data[start[is_wide] + k] = ranks[is_wide] >> 8 * k & 255
    return np.packbits(is_wide, bitorder="little").tobytes(), data.tobytes()


def places(wide: int) -> tuple[np.ndarray, np.ndarray]:
    """For every control byte: where each of its eight ids starts, and the bytes that all eight take."""
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
    widths = 1 + bits * (wide - 1)
    ends = np.cumsum(widths, axis=1)
    return ends - widths, ends[:, -1]


def decode_ranks(control: bytes, data: bytes, count: int, wide: int) -> np.ndarray:
    """The ranks written by ``encode_ranks``."""
    starts, lengths = places(wide)
    codes = np.frombuffer(control, np.uint8)
    before = np.cumsum(lengths[codes]) - lengths[codes]
    at = (before[:, None] + starts[codes]).ravel()[:count]
    is_wide = np.unpackbits(codes, count=count, bitorder="little").astype(bool)
    held = np.frombuffer(data, np.uint8)
    ranks = held[at].astype(np.int64)
    for k in range(1, wide):
        ranks[is_wide] |= held[at[is_wide] + k].astype(np.int64) << 8 * k
    return ranks


def token_ids(documents: DataFrame, tokenizer: str, end_id: int, id_col: str = "doc_id",
              text_col: str = "text") -> DataFrame:
    """Per row: ``doc_id`` and the ids of its whole text plus ``end_id`` (NULL text: ``end_id`` alone).

    ``ids`` are little-endian unsigned integers of 16 bits where the tokenizer's ids fit, else 32.
    """
    end = end_id.to_bytes(4, "little")

    def rows(batch):
        coder = encoder(tokenizer)
        kind = id_type(coder.tokenizer.get_vocab_size())
        texts = (coder.encode(text.as_py()) + end for text in batch.column(1))
        yield {"doc_id": batch.column(0),
               "ids": pa.array([np.frombuffer(ids, "<u4").astype(kind).tobytes() for ids in texts], pa.binary())}

    source = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_arrow(source, rows, "doc_id long, ids binary")


def id_type(vocabulary: int) -> str:
    """The integer type that holds ids below ``vocabulary``."""
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def frequency_ranks(ids: DataFrame, kind: str) -> list[int]:
    """Token ids by falling count over all rows, ties by id; at most the vocabulary's size."""
    def count(batches):
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), kind), minlength=len(total))
            found[:len(total)] += total
            total = found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"token": used, "n": total[used]})
    counts = ids.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return [row.token for row in counts.orderBy(F.desc("n"), "token").collect()]


def write_tokens(documents: DataFrame, tokenizer: str, end_id: int, path: str, id_col: str = "doc_id",
                 text_col: str = "text") -> None:
    """Encode every text and write the dataset to the new folder ``path``, in ascending order of document id.

    NULL ids come first; rows that share an id are all kept, next to each other. Other columns are not read.
    """
    spark = documents.sparkSession
    ids = stash(token_ids(documents, tokenizer, end_id, id_col, text_col), "token_ids")
    kind = id_type(encoder(tokenizer).tokenizer.get_vocab_size())
    by_rank = frequency_ranks(ids, kind)
    wide = 2 if len(by_rank) <= 1 << 16 else 4
    rank_of = np.zeros(max(by_rank, default=0) + 1, np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))

    def blocks(batches):
        part, block = TaskContext.get().partitionId(), 0
        for batch in batches:
            texts = batch.column(1).to_pylist()
            sizes = np.array([len(t) for t in texts]) // np.dtype(kind).itemsize
            groups = np.cumsum(sizes) // BLOCK_IDS
            cuts = np.flatnonzero(np.append(True, groups[1:] != groups[:-1])).tolist() if texts else []
            for lo, hi in zip(cuts, [*cuts[1:], len(texts)], strict=True) if texts else ():
                control, data = encode_ranks(rank_of[np.frombuffer(b"".join(texts[lo:hi]), kind)], wide)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "block": block, "doc_ids": batch.column(0)[lo:hi].to_pylist(),
                    "lengths": sizes[lo:hi].tolist(), "wide": wide, "control": control, "data": data}], BLOCK_TYPES)
                block += 1

    ordered = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(blocks, BLOCK_SCHEMA).write.option("compression", "none").parquet(f"{path}/blocks")
    spark.createDataFrame([(by_rank,)], "tokens array<long>").coalesce(1).write.parquet(f"{path}/ranks")
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    sizes = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").groupBy("part", "block").agg(F.sum(total).alias("n"))
    starts, at = [], 0
    for row in sizes.orderBy("part", "block").collect():
        starts.append((row.part, row.block, at))
        at += row.n
    spark.createDataFrame(starts, "part int, block int, first long").coalesce(1).write.parquet(f"{path}/parts")


BLOCK_SCHEMA = ("part int, block int, doc_ids array<long>, lengths array<long>, wide int, control binary, "
                "data binary")
BLOCK_TYPES = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                         ("lengths", pa.list_(pa.int64())), ("wide", pa.int32()), ("control", pa.binary()),
                         ("data", pa.binary())])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a dataset: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers.
    """
    by_rank = np.array(spark.read.schema("tokens array<long>").parquet(f"{path}/ranks").first().tokens, "<u4")
    starts = spark.read.schema("part int, block int, first long").parquet(f"{path}/parts")

    def rows(batch):
        for row in batch.to_pylist():
            sizes = np.array(row["lengths"], np.int64)
            ids = by_rank[decode_ranks(row["control"], row["data"], int(sizes.sum()), row["wide"])].tobytes()
            ends = np.cumsum(sizes)
            yield {"doc_id": pa.array(row["doc_ids"], pa.int64()), "start": row["first"] + ends - sizes, "n_tokens": sizes,
                   "ids": pa.array([ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)],
                                   pa.binary())}

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks").join(starts, ["part", "block"])
    return map_arrow(blocks, rows, "doc_id long, start long, n_tokens long, ids binary")
