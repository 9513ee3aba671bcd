"""Pack tokenised documents into training windows by best-fit decreasing."""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from costweave.llm.common import map_arrow
from costweave.llm.tokenizing import encoder

WINDOW = 1024


class OpenWindows:
    """Windows with room left, found by a segment tree over remaining capacity.

    Leaf ``c`` counts the open windows with exactly ``c`` free places and every
    inner node adds up its children, so the tightest window that fits a length
    is the first non-empty leaf from that length on.
    """

    def __init__(self, window: int):
        self.window = window
        self.leaves = 1 << window.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]
        self.opened = 0

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.tree[node] += change
            node >>= 1

    def tightest(self, length: int) -> int:
        """The least remaining capacity of at least ``length`` among open windows, or 0."""
        node = length + self.leaves
        if self.tree[node]:
            return length
        while node > 1:
            if not node & 1 and self.tree[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.tree[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return 0

    def place(self, length: int) -> tuple[int, int]:
        """Put ``length`` ids into the tightest window that fits, or a new one: its number and the offset there."""
        room = self.tightest(length)
        if room:
            number = self.by_room[room].pop()
            self._add(room, -1)
        else:
            room, number = self.window, self.opened
            self.opened += 1
        if room > length:
            self.by_room[room - length].append(number)
            self._add(room - length, 1)
        return number, self.window - room


def token_pieces(documents: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokenise whole texts and cut them into pieces of at most ``window`` ids.

    Every document ends with ``end_id`` (a NULL or empty text is that id alone).
    Returns ``doc_id``, ``start`` (ids of the document before the piece),
    ``length``, ``doc_tokens`` and ``ids`` (little-endian unsigned 32-bit).
    All pieces but a document's last are full windows.
    """
    end = end_id.to_bytes(4, "little")

    def rows(batch):
        encode = encoder(tokenizer, cache_chars=3_000_000).encode
        out, size = [[] for _ in range(5)], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = encode(text.as_py()) + end
            for at in range(0, len(ids), 4 * window):
                piece = ids[at:at + 4 * window]
                for column, value in zip(out, (doc_id, at // 4, len(piece) // 4, len(ids) // 4, piece), strict=True):
                    column.append(value)
            size += len(ids)
            if size > 1 << 22:
                yield columns(out)
                out, size = [[] for _ in range(5)], 0
        yield columns(out)

    def columns(out):
        return {"doc_id": pa.array(out[0], pa.int64()), "start": pa.array(out[1], pa.int64()),
                "length": pa.array(out[2], pa.int64()), "doc_tokens": pa.array(out[3], pa.int64()),
                "ids": pa.array(out[4], pa.binary())}

    source = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return map_arrow(source, rows, "doc_id long, start long, length long, doc_tokens long, ids binary")


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Assign every piece a place: adds ``sequence_id`` and ``offset`` to the columns of ``pieces``.

    ``pieces`` has a ``length`` of 1 to ``window``; all other columns pass
    through. Pieces are dealt to tasks by hash and sorted by falling length,
    and each task fills its own windows, holding only the open windows in
    memory. Offsets in a sequence have no gaps. Pieces longer than ``window``
    are an error.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    order = F.xxhash64(*columns)
    dealt = (pieces.select(*columns, order.alias("_order")).repartition("_order")
             .sortWithinPartitions(F.col("length").desc(), "_order").drop("_order"))

    def assign(batches):
        windows, base = OpenWindows(window), TaskContext.get().partitionId() << 40
        for batch in batches:
            placed = [windows.place(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([base + number for number, _ in placed], pa.int64()),
                 pa.array([at for _, at in placed], pa.int64())], [*batch.schema.names, "sequence_id", "offset"])

    places = [StructField("sequence_id", LongType()), StructField("offset", LongType())]
    return dealt.mapInArrow(assign, StructType([*dealt.schema.fields, *places]))


def sequences(packed: DataFrame) -> DataFrame:
    """The ids of every sequence in order: ``sequence_id``, ``n_tokens``, ``ids`` and the ``doc_ids`` in it."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("_parts"))
    joined = F.aggregate("_parts", F.lit(b"").cast("binary"), lambda ids, part: F.concat(ids, part["ids"]))
    return grouped.select("sequence_id", "n_tokens", joined.alias("ids"), F.col("_parts.doc_id").alias("doc_ids"))
