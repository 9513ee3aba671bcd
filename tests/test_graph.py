from costweave.operators.graph import connected_components


def test_long_chain_is_one_group(spark):
    edges = spark.createDataFrame([(f"n{i:04}", f"n{i + 1:04}") for i in range(300)] + [("x", "y")], "src string, dst string")
    nodes = edges.selectExpr("src as node_id").union(edges.selectExpr("dst")).distinct()
    groups = {r.group_id: r["count"] for r in connected_components(edges, nodes).groupBy("group_id").count().collect()}
    assert groups == {"n0000": 301, "x": 2}
