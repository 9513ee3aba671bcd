"""Connected groups of linked resources.

Resources link through volume attachments, elastic addresses, load balancer
membership and monitoring charges. Groups are the connected components of
that undirected graph, labelled by their smallest node id. Labels are found
by min-label propagation: each round every node takes the smallest label
among itself and its neighbours, then the label of the node it is labelled
with, until no label changes; the rounds grow with the logarithm of the longest
chain. Every round's result is stored, so the lineage stays one round deep.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costweave.operators.trace import is_monitoring, watched_instance
from costweave.session import stash


def resource_links(volumes: DataFrame, reservations: DataFrame, addresses: DataFrame,
                   balancers: DataFrame, normalized: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The link graph: (edges with ``src``/``dst``, nodes with ``node_id``)."""
    vol = (volumes.select("volume_id", F.explode("attachments").alias("a"))
           .select(F.col("volume_id").alias("src"), F.col("a.instance_id").alias("dst")))
    eip = (addresses.where(F.col("instance_id").isNotNull() & (F.col("instance_id") != ""))
           .select(F.col("public_ip").alias("src"), F.col("instance_id").alias("dst")))
    lbs = (balancers.select(F.concat_ws(":", "account_id", "load_balancer_name").alias("src"),
                            F.explode("instances").alias("m"))
           .select("src", F.col("m.instance_id").alias("dst")))
    mon = (normalized.where(is_monitoring(F.col("product_name"), F.col("usage_type"), F.col("resource_id")))
           .select(F.col("resource_id").alias("src"), watched_instance(F.col("resource_id")).alias("dst")))
    edges = (vol.unionByName(eip).unionByName(lbs).unionByName(mon)
             .where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct())
    instance_ids = (reservations.select(F.explode("instances").alias("i"))
                    .select(F.col("i.instance_id").alias("node_id")).where(F.col("node_id").isNotNull()))
    nodes = (edges.select(F.col("src").alias("node_id"))
             .unionByName(edges.select(F.col("dst").alias("node_id")))
             .unionByName(instance_ids).distinct())
    return edges, nodes


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``node_id`` and ``group_id`` (smallest node id of its component) for every node."""
    both = (edges.select("src", "dst")
            .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
            .distinct())
    both = stash(both, "graph_edges")
    labels = stash(nodes.select("node_id", F.col("node_id").alias("group_id")), "graph_labels")
    while True:
        offered = (both.join(labels, both.src == labels.node_id)
                   .groupBy(F.col("dst").alias("node_id")).agg(F.min("group_id").alias("offer")))
        updated = (labels.join(offered, "node_id", "left")
                   .select("node_id", F.least("group_id", F.coalesce("offer", "group_id")).alias("group_id"),
                           (F.col("offer") < F.col("group_id")).alias("moved")))
        updated = stash(updated, "graph_labels")
        if updated.where(F.col("moved")).isEmpty():
            return updated.select("node_id", "group_id")
        # A label is a node too: taking that node's own label halves the way to the smallest one.
        roots = updated.select(F.col("node_id").alias("group_id"), F.col("group_id").alias("root"))
        labels = stash(updated.join(roots, "group_id").select("node_id", F.col("root").alias("group_id")), "graph_labels")
