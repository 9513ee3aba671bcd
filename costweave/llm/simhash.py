"""SimHash fingerprints of texts, and all fingerprints within a Hamming radius.

Every term of a text (a pair of neighbouring words) is hashed to 256 bits and
votes for or against each bit with its weight, so texts with many terms in
common have fingerprints that differ in few bits.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costweave.llm.common import hashed, map_arrow, words
from costweave.session import stash

BITS = 256
# Texts are near from this likeness on: in ordinary texts, a few changed words in a hundred.
NEAR = 0.95
LANES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)


def fingerprint(tokens: list[bytes]) -> np.ndarray:
    """The fingerprint of a word list as four unsigned 64-bit integers; all zero without words."""
    if not tokens:
        return np.zeros(4, np.uint64)
    values = hashed(tokens)
    if len(values) > 1:
        values = values[:-1] * np.uint64(0x9FB21C651E98DF25) + values[1:]
    terms, counts = np.unique(values, return_counts=True)
    weights = (1 + np.log(counts)).astype(np.float32)
    votes = np.zeros(BITS)
    for at in range(0, len(terms), 4096):
        wide = (terms[at:at + 4096, None] ^ terms[at:at + 4096, None] >> np.uint64(31)) * LANES
        wide ^= wide >> np.uint64(32)
        bits = np.unpackbits(wide.view(np.uint8), axis=1).astype(np.float32)
        votes += weights[at:at + 4096] @ (2 * bits - 1)
    return np.packbits(votes > 0).view(np.uint64)


def add_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace text columns by fingerprints: ``columns`` maps a text column to the name of its ``array<long>``.

    NULL is empty text; texts without words have a fingerprint of zeros. All other columns pass through.
    """
    rest = [c for c in texts.columns if c not in columns]

    def rows(batch):
        out = {name: batch.column(name) for name in rest}
        for column, name in columns.items():
            prints = [fingerprint(words(t.as_py())) for t in batch.column(column)]
            flat = np.concatenate([*prints, np.zeros(0, np.uint64)]).view(np.int64)
            out[name] = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, 4), pa.int32()), pa.array(flat))
        yield out

    types = [f"`{name}` {kind}" for name, kind in texts.select(*rest).dtypes] + [f"`{name}` array<long>" for name in columns.values()]
    return map_arrow(texts.select(*rest, *[F.col(c).cast("binary").alias(c) for c in columns]), rows, ", ".join(types))


def distance(one: Column, two: Column) -> Column:
    """Number of bits in which two fingerprints differ."""
    return sum((F.bit_count(one[k].bitwiseXOR(two[k])) for k in range(1, 4)), F.bit_count(one[0].bitwiseXOR(two[0])))


def likeness(one: Column, two: Column) -> Column:
    """0 to 1: the estimated cosine of the two texts' term weights, 0 where it is negative."""
    return F.greatest(F.lit(0.0), F.cos(distance(one, two) * (np.pi / BITS)))


def as_text(print_: Column) -> Column:
    """A fingerprint as 64 hexadecimal digits."""
    return F.lower(F.concat(*(F.lpad(F.hex(print_[k]), 16, "0") for k in range(4))))


def radius_of(least: float) -> int:
    """The number of differing bits up to which two texts have at least the given ``likeness``."""
    return int(np.arccos(least) * BITS / np.pi)


def _part(print_: Column, bits: int, turned: int = 0) -> list[Column]:
    """The integers of a fingerprint with only the given bits kept, those in ``turned`` inverted."""
    def lane(value: int, k: int) -> Column:
        return F.lit(int.from_bytes((value >> 64 * k & (1 << 64) - 1).to_bytes(8), signed=True)).cast("long")
    return [print_[k].bitwiseXOR(lane(turned, k)).bitwiseAND(lane(bits, k)) for k in range(4) if bits >> 64 * k & (1 << 64) - 1]


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, fixed: int = 1, turns: int = 0) -> DataFrame:
    """Pairs (``query``, ``match``) of fingerprints at most ``radius`` bits apart, each other's equals included.

    ``queries`` and ``prints`` have a column ``print`` without repeats. The
    bits are cut into blocks, so many that ``fixed`` of them differ in at most
    ``turns`` bits each, however ``radius`` bits are spread. So one table per
    choice of ``fixed`` blocks, keyed by them, finds every pair; it is asked for
    a query's own blocks and for those with up to ``turns`` bits inverted. More
    turns allow fewer and longer blocks, at the cost of more keys per query.
    Both sides are shuffled: a query has hundreds of keys, which the planner does
    not foresee when it takes the few queries for small enough to broadcast.
    """
    count = radius // (turns + 1) + fixed
    cuts = [round(k * BITS / count) for k in range(count + 1)]
    blocks = [[1 << bit for bit in range(cuts[k], cuts[k + 1])] for k in range(count)]

    def keyed(df: DataFrame, name: str, turns: int) -> DataFrame:
        inverted = [[sum(bits) for n in range(turns + 1) for bits in combinations(block, n)] for block in blocks]
        keys = [F.struct(F.lit(chosen[-1]).alias("last"),
                         F.xxhash64(F.lit(table), *_part(F.col("print"), sum(sum(blocks[b]) for b in chosen), sum(turned))).alias("key"))
                for table, chosen in enumerate(combinations(range(count), fixed)) for turned in product(*(inverted[b] for b in chosen))]
        return df.select(F.col("print").alias(name), F.inline(F.array(*keys)))

    query, match = F.col("query"), F.col("match")
    # A pair counts in the first table where it meets: no other block up to the last chosen one is as near.
    alike = [sum((F.bit_count(x.bitwiseXOR(y)) for x, y in zip(_part(query, sum(b)), _part(match, sum(b)), strict=True)), F.lit(0)) <= turns
             for b in blocks]
    met = sum((((F.col("last") >= k) & near).cast("int") for k, near in enumerate(alike)), F.lit(0))
    return (keyed(prints, "match", 0).join(keyed(queries, "query", turns).hint("merge"), ["last", "key"])
            .where((distance(query, match) <= radius) & (met == fixed)).select("query", "match").distinct())


def compare_versions(texts: DataFrame, every: int = 50, least: float = NEAR) -> DataFrame:
    """How near each text's fingerprint is to that of its edited version and of the next document.

    ``texts`` has ``doc_id``, ``next_id``, ``text`` and ``edited``. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited``, ``near_next`` and, for ids
    divisible by ``every``, ``near_documents``: how many documents, itself
    included, have a ``likeness`` of at least ``least``.
    """
    known = texts.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                         "text", "edited")
    prints = stash(add_fingerprints(known, {"text": "print", "edited": "edited_print"}), "fingerprints")
    following = prints.groupBy(F.col("doc_id").alias("next_id")).agg(F.first("print").alias("next_print"))
    copies = prints.groupBy("print").agg(F.count("*").alias("copies"))
    asked = prints.where(F.col("doc_id") % every == 0).select("print").distinct()
    near = (within_radius(asked, copies.select("print"), radius_of(least), turns=1).join(copies.withColumnRenamed("print", "match"), "match")
            .groupBy(F.col("query").alias("print")).agg(F.sum("copies").alias("near_documents")))
    return (prints.join(following, "next_id", "left").join(near, "print", "left")
            .select("doc_id", "n_chars", "edited_sha256", as_text(F.col("print")).alias("fingerprint"),
                    as_text(F.col("edited_print")).alias("edited_fingerprint"),
                    likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                    likeness(F.col("print"), F.col("next_print")).alias("near_next"),
                    F.when(F.col("doc_id") % every == 0, F.col("near_documents")).alias("near_documents")))
