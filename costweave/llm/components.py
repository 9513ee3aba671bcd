"""Connected components of an edge table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.llm.common import spread_join
from costweave.session import stash


def _star(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """One star step: link neighbours of every node to the smallest node among them and itself.

    Large-star links a node's larger neighbours; small-star links the node and
    its smaller neighbours. Both keep the components.
    """
    if keep_larger:
        sides = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = sides.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    moved = spread_join(sides, least, "a")
    if keep_larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select("b", "low").unionByName(moved.select(F.col("a").alias("b"), "low"))
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (columns ``a``, ``b``): ``node`` and ``component``, its smallest reachable node.

    Every step writes its edges to the shared checkpoint folder, so a lost
    executor never repeats earlier steps, and no step holds a component in one
    task. Edges with a NULL end and loops are ignored.
    """
    edges = stash(edges.select("a", "b").where("a != b").distinct(), "edges")
    while True:
        edges = stash(_star(edges, keep_larger=True), "large_star")
        edges = stash(_star(edges, keep_larger=False), "small_star")
        # Done when all edges lead to centres: one edge per node, and none from a centre.
        split = edges.groupBy("a").count().where("count > 1").select("a")
        if split.unionByName(edges.join(edges.select(F.col("b").alias("a")), "a", "left_semi").select("a")).isEmpty():
            break
    # Every node but the smallest of its component is now linked to that one.
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
