"""Distributed connected components, computed without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelback.operators.joins import join_with_auto_broadcast
from parcelback.sources.workspace import Store


def with_root(
    df: DataFrame, forest: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Set `root_col` to the root of the node in `node_col`. A node missing from the forest is its own root."""
    joined = join_with_auto_broadcast(
        df,
        forest.select(F.col("node").alias(node_col), F.col("root").alias("found")),
        [node_col],
    )
    return joined.withColumn(root_col, F.coalesce("found", node_col)).drop("found")


def _compress_paths(forest: DataFrame, store: Store) -> DataFrame:
    """Link every node directly to its root by pointer jumping. Each iteration halves the tree depth."""
    while True:
        with_grandparent = with_root(forest, forest, "root", "further")
        if with_grandparent.filter("further != root").isEmpty():
            return forest
        forest = store(with_grandparent.selectExpr("node", "further AS root"))


def find_connected_components(
    edges: DataFrame, store: Store, forest: DataFrame | None = None
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node reachable through the materialized `edges` (a, b).

    Pass a previous result as `forest` to add edges incrementally. Each iteration attaches every component to its
    smallest neighbour, which at least halves the component count every two iterations. High-degree nodes are only
    aggregated or looked up.
    """
    while True:
        if forest is not None:
            edges = with_root(with_root(edges, forest, "a", "a"), forest, "b", "b")
        edges = edges.filter("a != b").selectExpr(
            "least(a, b) AS a", "greatest(a, b) AS b"
        )
        if edges.isEmpty():
            return (
                store(edges.selectExpr("b AS node", "a AS root"))
                if forest is None
                else forest
            )
        edges = store(edges)
        parents = edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        forest = _compress_paths(
            store(parents if forest is None else forest.unionByName(parents)), store
        )
