"""Exact de-duplication with counting quotient filters.

Every partition builds quotient filters of its texts' 64-bit fingerprints.
A filter stores each fingerprint without loss as a slot position (quotient)
and a remainder, in sorted order, with a count; filters of the same range
therefore merge exactly by merging their sorted fingerprints. Only documents
whose merged count is above one go on to a comparison of their full texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.llm.common import BLANKS, spread_join
from costweave.session import stash

# A filter covers one range of fingerprints. Ranges are sized so that one
# holds about this many distinct fingerprints of the whole table.
RANGE_ITEMS = 1 << 19
REMAINDER_BITS = 32


class QuotientFilter:
    """Sorted 64-bit fingerprints with counts, packed as a counting quotient filter.

    The top bits of a fingerprint within its range name a home slot; the low
    ``REMAINDER_BITS`` plus the bits in between are the remainder. Items lie in
    fingerprint order at or after their home slot. Bit vectors mark used home
    slots, the last slot of each run, and slots that continue a counter.
    """

    @staticmethod
    def pack(prints: np.ndarray, counts: np.ndarray, range_bits: int) -> dict[str, bytes | int]:
        """Pack sorted distinct ``prints`` (uint64) of one range with their ``counts`` (at least 1)."""
        quotient_bits = max(1, int(np.ceil(np.log2(max(1, len(prints)) / 0.9))))
        shift = 64 - range_bits - quotient_bits
        inside = prints << np.uint64(range_bits) >> np.uint64(range_bits) if range_bits else prints
        home = (inside >> np.uint64(shift)).astype(np.int64)
        remainder = inside & np.uint64((1 << shift) - 1)
        # A count above one takes further slots: its digits, lowest first, after the remainder.
        extra = np.zeros(len(prints), np.int64)
        left = counts.astype(np.uint64) - np.uint64(1)
        while left.any():
            extra += left > 0
            left >>= np.uint64(REMAINDER_BITS)
        width = 1 + extra
        before = np.cumsum(width) - width
        start = np.maximum.accumulate(home - before) + before if len(prints) else home
        slots = int(max(1 << quotient_bits, start[-1] + width[-1] if len(prints) else 0))
        values, used, last, digit = (np.zeros(slots, np.uint64), np.zeros(slots, bool), np.zeros(slots, bool),
                                     np.zeros(slots, bool))
        values[start] = remainder
        used[home] = True
        run_ends = np.append(home[1:] != home[:-1], True) if len(home) else np.zeros(0, bool)
        last[(start + extra)[run_ends]] = True
        left = counts.astype(np.uint64) - np.uint64(1)
        for k in range(int(extra.max(initial=0))):
            more = extra > k
            values[start[more] + 1 + k] = left[more] & np.uint64((1 << REMAINDER_BITS) - 1)
            digit[start[more] + 1 + k] = True
            left >>= np.uint64(REMAINDER_BITS)
        filled = np.zeros(slots + 1, np.int64)
        np.add.at(filled, start, 1)
        np.add.at(filled, start + width, -1)
        filled = np.cumsum(filled[:-1]) > 0
        return {"quotient_bits": quotient_bits, "slots": slots, "used": np.packbits(used).tobytes(),
                "last": np.packbits(last).tobytes(), "digit": np.packbits(digit).tobytes(),
                "filled": np.packbits(filled).tobytes(),
                "remainders": _pack_bytes(values[filled], (max(shift, REMAINDER_BITS) + 7) // 8)}

    @staticmethod
    def unpack(packed: dict, range_id: int, range_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """The sorted fingerprints and counts of a packed filter."""
        slots, quotient_bits = packed["slots"], packed["quotient_bits"]
        shift = 64 - range_bits - quotient_bits
        bits = {k: np.unpackbits(np.frombuffer(packed[k], np.uint8), count=slots).astype(bool)
                for k in ("used", "last", "digit", "filled")}
        at = np.flatnonzero(bits["filled"])
        values = _unpack_bytes(packed["remainders"], (max(shift, REMAINDER_BITS) + 7) // 8)
        digit, last = bits["digit"][at], bits["last"][at]
        heads = np.flatnonzero(~digit)
        # The n-th run belongs to the n-th used home slot.
        run = np.cumsum(last) - last
        home = np.flatnonzero(bits["used"])[run[heads]].astype(np.uint64)
        prints = home << np.uint64(shift) | values[heads]
        if range_bits:
            prints |= np.uint64(range_id) << np.uint64(64 - range_bits)
        counts = np.ones(len(heads), np.int64)
        owner = np.cumsum(~digit) - 1
        place = np.arange(len(at)) - heads[owner] - 1 if len(at) else at
        np.add.at(counts, owner[digit], values[digit].astype(np.int64) << (place[digit] * REMAINDER_BITS))
        return prints, counts


def _pack_bytes(values: np.ndarray, width: int) -> bytes:
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]).tobytes()


def _unpack_bytes(data: bytes, width: int) -> np.ndarray:
    wide = np.zeros((len(data) // width, 8), np.uint8)
    wide[:, :width] = np.frombuffer(data, np.uint8).reshape(-1, width)
    return wide.reshape(-1).view("<u8")


def merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted (fingerprints, counts) lists exactly; counts of equal fingerprints add up."""
    prints = np.concatenate([p for p, _ in parts])
    counts = np.concatenate([c for _, c in parts])
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    first = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])) if len(prints) else np.zeros(0, np.int64)
    return prints[first], np.add.reduceat(counts, first) if len(first) else counts


FILTER_SCHEMA = ("range_id long, quotient_bits int, slots long, used binary, last binary, digit binary, "
                 "filled binary, remainders binary")


def partition_filters(prints: DataFrame, range_bits: int) -> DataFrame:
    """One quotient filter per partition and fingerprint range of column ``print`` (signed 64-bit)."""
    def build(batches):
        held = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for batch in batches:
            found, counts = np.unique(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64),
                                      return_counts=True)
            held.append((found, counts))
            if len(held) > 16:
                held = [merge_counts(held)]
        found, counts = merge_counts(held)
        if not len(found):
            return
        ranges = found >> np.uint64(64 - range_bits) if range_bits else np.zeros(len(found), np.uint64)
        cuts = np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1]))
        for lo, hi in zip(cuts, [*cuts[1:], len(found)], strict=True):
            row = {"range_id": int(ranges[lo])} | QuotientFilter.pack(found[lo:hi], counts[lo:hi], range_bits)
            yield pa.RecordBatch.from_pylist([row], FILTER_TYPES)
    return prints.select("print").mapInArrow(build, FILTER_SCHEMA)


FILTER_TYPES = pa.schema([("range_id", pa.int64()), ("quotient_bits", pa.int32()), ("slots", pa.int64()),
                          *[(k, pa.binary()) for k in ("used", "last", "digit", "filled", "remainders")]])


def repeated_prints(filters: DataFrame, range_bits: int) -> DataFrame:
    """Merge all filters of each range; return the fingerprints counted more than once, with their counts."""
    def merge(table: pa.Table) -> pa.Table:
        found, counts = merge_counts([QuotientFilter.unpack(row, row["range_id"], range_bits)
                                      for row in table.to_pylist()])
        again = counts > 1
        return pa.table({"print": found[again].view(np.int64), "copies": counts[again]})
    return filters.groupBy("range_id").applyInArrow(merge, "print long, copies long")


def normalised(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the text with every white-space run made one space (NULL: empty) and its 64-bit ``print``."""
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), BLANKS, " ")
    source = documents.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    return source.withColumn("print", F.xxhash64("text"))


def duplicate_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after white-space runs become one
    space; NULL counts as empty text, so NULL and empty rows are one group. Of
    equal texts the row with the smallest id stays (``keep_id``). Rows that
    share both text and id all carry that id; ``kept`` is true for each of
    them. A group whose ids are all NULL has ``keep_id`` NULL and keeps its
    rows. Other columns are ignored. An empty table gives an empty result.
    """
    texts = normalised(documents, id_col, text_col)
    prints = stash(texts.select("doc_id", "print", F.unhex(F.sha2("text", 256)).alias("sha")), "digests")
    total = prints.count()
    range_bits = max(0, int(np.ceil(np.log2(max(1, total) / RANGE_ITEMS))))
    again = stash(repeated_prints(partition_filters(prints, range_bits), range_bits), "repeated")

    # Full texts of the repeated fingerprints only. Grouping by the text itself
    # compares bytes, and copies collapse inside each task before the shuffle.
    groups = (texts.join(again, "print", "left_semi").groupBy("text")
              .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1")
              .select(F.unhex(F.sha2("text", 256)).alias("sha"), "keep_id", "group_size"))
    joined = spread_join(prints, stash(groups, "copies"), "sha", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                         F.coalesce(F.col("doc_id") == keep, keep.isNull()).alias("kept"),
                         F.lower(F.hex("sha")).alias("text_sha256"))


def drop_copies(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``documents`` with one row of each group of equal texts, all columns unchanged.

    The row with the smallest id stays; where several rows share that id and
    text, one of them does. Groups without any id are reduced to one row too.
    """
    copies = stash(duplicate_groups(documents, id_col, text_col).where("group_size > 1")
                   .groupBy(F.col("doc_id").alias("_id"), F.unhex("text_sha256").alias("_sha")).agg(F.first("kept").alias("kept"),
                                                                                                   F.count("*").alias("n")), "copied_texts")
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), BLANKS, " ")
    marked = documents.withColumns({"_id": F.col(id_col).cast("long"), "_sha": F.unhex(F.sha2(text, 256))})

    def matched(rows: DataFrame, how: str) -> DataFrame:
        return marked.join(rows, marked["_id"].eqNullSafe(rows["_id"]) & (marked["_sha"] == rows["_sha"]), how)

    # Whole documents are shuffled once, by id and text, so copies of one text go to many tasks.
    again = copies.where("kept and n > 1")
    rest = matched(copies.where("not kept or n > 1"), "left_anti")
    if not again.isEmpty():
        rest = rest.unionByName(matched(again, "left_semi").dropDuplicates(["_id", "_sha"]))
    return rest.drop("_id", "_sha")
