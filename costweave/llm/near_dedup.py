"""Near-duplicate documents: MinHash banding, signature and full-set checks, connected components.

Documents are compared as sets of word shingles. Minima of many universal hash
functions form a signature; documents that agree on all minima of a band share
a bucket. A bucket never lists all its pairs: its documents are first compared
with one leader, and linked documents become one component. Where buckets still
span several components, the documents outside the largest one are compared
with all others in blocks, and each block returns components, not pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.llm.common import hashed, map_arrow, spread_join, words
from costweave.llm.components import connected_components
from costweave.session import stash

# At a similarity of 0.8, two documents miss each other in all of 50 bands of 6
# minima with a probability of 3e-7.
BANDS, ROWS = 50, 6

# Further minima that tell how alike two documents are before their full sets
# are compared. The estimate's standard error is at most 0.063.
SIGNATURE = 64

# Bytes of shingle hashes, and documents, on one side of a block comparison.
BLOCK_BYTES, BLOCK_ROWS = 4_000_000, 2000


def shingles(tokens: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles; a shorter text is one shingle, no words are none."""
    if not tokens:
        return np.zeros(0, np.uint64)
    values = hashed(tokens)
    width = min(width, len(values))
    joined = np.zeros(len(values) - width + 1, np.uint64)
    for k in range(width):
        joined = joined * np.uint64(0x9E3779B97F4A7C15) + values[k:k + len(joined)]
        joined ^= joined >> np.uint64(29)
    # Sorting and comparing neighbours is several times as fast as ``np.unique``.
    joined.sort()
    return joined[np.append(True, joined[1:] != joined[:-1])]


def minima(items: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The minimum of every universal hash ``factor * x + offset`` (mod 2**32), x being the upper half of an item."""
    low = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    items = (items >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(items), 1024):
        block = items[at:at + 1024]
        # As many functions at once as keep the table of hashes in the processor's cache.
        step = 30 * 1024 // len(block)
        for k in range(0, len(factors), step):
            found = factors[k:k + step, None] * block
            found += offsets[k:k + step, None]
            np.minimum(low[k:k + step], found.min(axis=1), out=low[k:k + step])
    return low


def hash_family(count: int, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Odd factors and offsets of ``count`` universal hash functions."""
    draw = np.random.default_rng(seed)
    return draw.integers(0, 2**31, count, np.uint32) * np.uint32(2) + np.uint32(1), draw.integers(0, 2**32, count, np.uint32)


def sketches(documents: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles``, ``set_key`` (digest of the shingle set) and ``bands`` (bucket keys)."""
    factors, offsets = hash_family(BANDS * ROWS)

    def rows(batch):
        sizes, keys, bands = [], [], []
        for text in batch.column(1):
            found = shingles(words(text.as_py()), width)
            sizes.append(len(found))
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            signature = minima(found, factors, offsets).reshape(BANDS, ROWS)
            bands.append([xxhash.xxh3_64_intdigest(band, k) for k, band in enumerate(map(bytes, signature))]
                         if len(found) else [])
        flat = np.array([b for own in bands for b in own], np.uint64).view(np.int64)
        ends = np.cumsum([0, *map(len, bands)]).astype(np.int32)
        yield {"doc_id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()), "set_key": pa.array(keys, pa.binary()),
               "bands": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, pa.int64()))}

    return map_arrow(source(documents, id_col, text_col), rows,
                     "doc_id long, n_shingles long, set_key binary, bands array<long>")


def source(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))


def shingle_sets(documents: DataFrame, width: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``doc_id``, ``items`` (its sorted shingle hashes) and ``signature`` (their minima), as bytes."""
    factors, offsets = hash_family(SIGNATURE, seed=11)

    def rows(batch):
        found = [shingles(words(t.as_py()), width) for t in batch.column(1)]
        yield {"doc_id": batch.column(0), "items": pa.array([f.tobytes() for f in found], pa.binary()),
               "signature": pa.array([minima(f, factors, offsets).tobytes() for f in found], pa.binary())}
    return map_arrow(source(documents, id_col, text_col), rows, "doc_id long, items binary, signature binary")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Signatures are compared first; pairs whose estimated similarity is over six
    standard errors too low do not go on to the comparison of the full sets.
    """
    def rows(batch):
        one, two = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint32).reshape(-1, SIGNATURE) for k in (2, 3))
        keep = (one == two).mean(axis=1) >= percent / 100 - 0.4
        for k in np.flatnonzero(keep).tolist():
            sets = [np.frombuffer(batch.column(c)[k].as_buffer(), np.uint64) for c in (4, 5)]
            both = np.sort(np.concatenate(sets), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            keep[k] = 100 * common >= percent * (len(both) - common)
        keep = pa.array(keep, pa.bool_())
        yield {"a": batch.column(0).filter(keep), "b": batch.column(1).filter(keep)}

    sides = [sets.select(F.col("doc_id").alias(k), F.col("signature").alias(f"{k}_signature"), F.col("items").alias(f"{k}_items"))
             for k in ("a", "b")]
    joined = spread_join(pairs, sides[0], "a").join(sides[1], "b")
    return map_arrow(joined.select("a", "b", "a_signature", "b_signature", "a_items", "b_items"), rows, "a long, b long")


def linked_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components among ``members`` (``bucket``, ``id``): ``node`` and ``component`` of all nodes with a link."""
    # First the cheap comparisons: every document with the smallest id of its buckets.
    leaders = stash(members.groupBy("bucket").agg(F.min("id").alias("leader")), "leaders")
    stars = stash(spread_join(members, leaders, "bucket").where("id != leader").select("bucket", "id", "leader"), "stars")
    links = stash(similar_pairs(stars.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct(), sets, percent),
                  "links")
    labels = stash(connected_components(links), "components")

    # Then the rest: buckets whose documents are not yet one component.
    component = F.coalesce("component", "node")
    nodes = stash(sets.select(F.col("doc_id").alias("node")).distinct().join(labels, "node", "left")
                  .select("node", component.alias("component")), "labelled")
    ends = (stars.join(nodes.select(F.col("node").alias("id"), F.col("component").alias("one")), "id")
            .join(nodes.select(F.col("node").alias("leader"), F.col("component").alias("two")), "leader"))
    unsettled = ends.groupBy("bucket").agg(F.max(F.col("one") != F.col("two")).alias("split")).where("split").select("bucket")
    loose = spread_join(stars, unsettled, "bucket", "left_semi").select(F.col("id").alias("a"), F.col("leader").alias("b"))
    groups = stash(connected_components(loose).select("node", F.col("component").alias("group")), "groups")
    more = stash(block_links(groups.join(nodes, "node"), sets, percent), "block_links")
    return connected_components(links.unionByName(more))


def block_links(grouped: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join the components of each group of candidates (``node``, ``component``, ``group``).

    The documents outside a group's largest component are compared with all of
    the group. Both sides are dealt into blocks of about ``BLOCK_BYTES`` and at most about ``BLOCK_ROWS`` documents, so no
    task holds a whole group. Each pair of blocks returns an edge from every
    linked document to the smallest one it reaches there: no more edges than
    documents.
    """
    full = stash(grouped.join(sets.select(F.col("doc_id").alias("node"), "items"), "node"), "candidates")
    parts = full.groupBy("group", "component").agg(F.count("*").alias("n"), F.sum(F.length("items")).alias("bytes"))
    sizes = parts.groupBy("group").agg(F.max_by("component", F.struct("n", "component")).alias("largest"),
                                       F.ceil(F.greatest(F.sum("bytes") / BLOCK_BYTES, F.sum("n") / BLOCK_ROWS)).alias("blocks"))
    dealt = spread_join(full, sizes, "group").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))

    def in_blocks(rows, name):
        return rows.groupBy("group", "block").agg(F.collect_list(F.struct("node", "items")).alias(name)).drop("block")

    loose = in_blocks(dealt.where("component != largest"), "loose")
    pairs = loose.join(in_blocks(dealt, "others"), "group").select("loose", "others")

    def rows(batch):
        for k in range(batch.num_rows):
            sides = []
            for column in (0, 1):
                held = batch.column(column)[k].values
                sides.append((held.field("node").to_numpy(), [np.frombuffer(i.as_buffer(), np.uint64) for i in held.field("items")]))
            ids, low = reachable(*sides[0], *sides[1], percent)
            yield {"a": ids, "b": low}
    return map_arrow(pairs, rows, "a long, b long").distinct()


def reachable(ids: np.ndarray, sets: list[np.ndarray], other_ids: np.ndarray, others: list[np.ndarray],
              percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Compare every set with every other one; return linked ids with the smallest id each reaches."""
    sizes, other_sizes = (np.array([len(s) for s in side], np.int64) for side in (sets, others))
    found = np.unique(np.concatenate(sets))
    common = np.zeros((len(sets), len(others)), np.float32)
    # Only items on both sides count; the tables of who has which item are multiplied in slices.
    found = found[np.isin(found, np.concatenate(others))]
    for at in range(0, len(found), 4096):
        part = found[at:at + 4096]
        common += incidence(sets, part) @ incidence(others, part).T
    linked = 100 * common >= percent * (sizes[:, None] + other_sizes[None, :] - common)
    low, other_low = ids.copy(), other_ids.copy()
    top = np.iinfo(np.int64).max
    while True:
        before = low.sum(dtype=object) + other_low.sum(dtype=object)
        low = np.minimum(low, np.where(linked, other_low[None, :], top).min(axis=1))
        other_low = np.minimum(other_low, np.where(linked, low[:, None], top).min(axis=0))
        if low.sum(dtype=object) + other_low.sum(dtype=object) == before:
            break
    every, smallest = np.concatenate([ids, other_ids]), np.concatenate([low, other_low])
    moved = every != smallest
    return every[moved], smallest[moved]


def incidence(sets: list[np.ndarray], items: np.ndarray) -> np.ndarray:
    """One row per set and one column per item (sorted): 1 where the set has the item."""
    table = np.zeros((len(sets), len(items)), np.float32)
    for row, own in zip(table, sets, strict=True):
        own = own[np.searchsorted(own, items[0]):np.searchsorted(own, items[-1], "right")]
        at = np.searchsorted(items, own)
        row[at[items[at] == own]] = 1
    return table


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """Per row of ``documents``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked when their sets of ``width``-word shingles have a
    Jaccard similarity of ``percent`` / 100 or more. Words are runs of
    characters other than ASCII white space, A-Z lower-cased. A shorter text is
    one shingle; a NULL or empty text, or one without words, has none and is
    linked with nothing. ``component_id`` is the smallest id a document reaches
    over links, itself included; ``kept`` marks the document with that id. Rows
    with a NULL id follow their text's component and are kept only where no row
    with an id has the same text. Other columns are ignored.
    """
    rows = stash(sketches(documents, width, id_col, text_col), "sketches")
    # Identical sets are one node, so thousands of copies cost no comparison.
    nodes = rows.where("n_shingles > 0").groupBy("set_key").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"))
    nodes = stash(nodes, "sets")
    buckets = nodes.where("id is not null").select("id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stash(buckets.join(shared, "bucket", "left_semi").distinct(), "members")
    needed = members.select(F.col("id").alias("doc_id")).distinct()
    candidates = documents.withColumn("_id", F.col(id_col).cast("long")).join(
        needed.withColumnRenamed("doc_id", "_id"), "_id", "left_semi")
    sets = stash(shingle_sets(candidates, width, id_col, text_col), "shingle_sets")
    labels = linked_components(members, sets, percent)
    named = stash(nodes.select("set_key", "id").join(labels.withColumnRenamed("node", "id"), "id", "left")
                  .select("set_key", F.coalesce("component", "id").alias("component")), "named_sets")
    joined = spread_join(rows.select("doc_id", "n_shingles", "set_key"), named, "set_key", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, component.isNull()).alias("kept"))


def drop_near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """``documents`` without the rows that ``near_duplicate_groups`` does not keep, all columns unchanged."""
    dropped = (near_duplicate_groups(documents, width, percent, id_col, text_col)
               .where("not kept and doc_id is not null").select(F.col("doc_id").alias("_id")).distinct())
    return (documents.withColumn("_id", F.col(id_col).cast("long"))
            .join(stash(dropped, "near_copies"), "_id", "left_anti").drop("_id"))
