"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatecast.operators.joins import lookup_join
from gatecast.session import checkpoint_rows


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest reachable node.

    Edges are undirected and may be duplicated. Self-loops and edges with a null endpoint are ignored, so
    nodes with no other edges are omitted. The edge count never grows, paths shrink geometrically, and
    adjacency lists are never collected: high-degree nodes are handled by partial aggregation and a salted join.
    """
    valid_edges = edges.toDF("one", "other").where("one <> other")
    oriented = valid_edges.select(
        F.greatest("one", "other").alias("node"),
        F.least("one", "other").alias("parent"),
    )
    parent_edges = checkpoint_rows(oriented.distinct())
    while not _is_star_forest(parent_edges):
        parent_edges = checkpoint_rows(_small_star_step(_large_star_step(parent_edges)))
    roots = parent_edges.select("parent", "parent").distinct()
    return parent_edges.union(roots).toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is either a root or a leaf with exactly one parent."""
    endpoints = edges.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, up, down)"
    )
    return (
        endpoints.groupBy("node")
        .agg((F.sum("up") + F.max("down")).alias("n"))
        .where("n > 1")
        .isEmpty()
    )


def _min_parent_per_node(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent")).toDF(key_col, "least")


def _large_star_step(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    joined = lookup_join(edges, _min_parent_per_node(edges, "parent"), ["parent"])
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star_step(edges: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined = lookup_join(edges, _min_parent_per_node(edges, "node"), ["node"], "inner")
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()
