"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It halves
path lengths instead of traversing one hop at a time, and never increases the number of edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallystar.operators.joins import lookup
from tallystar.workspace import stage


def connected_components(
    edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each connected ``node`` to the ``root`` (minimum node) of its component. Roots themselves are omitted."""
    edges = edges.selectExpr(
        f"greatest({src_column}, {dst_column}) AS high",
        f"least({src_column}, {dst_column}) AS low",
    )
    edges = stage(edges.filter("high > low").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = stage(_small_star(stage(_large_star(edges), "edges")), "edges")
    return edges.selectExpr("high AS node", "low AS root")


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_column)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = lookup(edges, _min_neighbours(edges, "low"), ["low"])
    return edges_with_min.selectExpr("high", "coalesce(lowest, low) AS low").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = lookup(edges, _min_neighbours(edges, "high"), ["high"], "inner")
    return edges_with_min.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, points)")
    flagged_nodes = endpoints.groupBy("node").agg(
        expr("max(points) = 1 AND count(*) > 1 AS tangled")
    )
    return flagged_nodes.filter("tangled").isEmpty()
