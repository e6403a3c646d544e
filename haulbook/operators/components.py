"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Path lengths
halve with each iteration, and no step collects a node's full adjacency list in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.operators.joins import Lookup, estimate_size_bytes
from haulbook.sources.scratch import materialize, materialize_and_measure, passes


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return one row per non-isolated `node`, with the smallest node in its component as the `component` ID."""
    node = F.col("node")
    neighbour = F.col("other")
    min_node = F.col("lowest")
    # Edges are always directed from the larger endpoint, `node`, to the smaller one, `other`.
    edges = df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("other"),
    )
    with passes() as start_iteration:
        while True:
            start_iteration()
            edges = materialize(edges.filter(node != neighbour).distinct())
            symmetric_edges = edges.union(edges.select(neighbour, node))
            min_neighbours, has_converged = _find_min_neighbours(symmetric_edges)
            if has_converged:
                return min_neighbours.table.select(node, min_node.alias("component"))
            edges = _small_star(_large_star(symmetric_edges, min_neighbours))


def _find_min_neighbours(symmetric_edges: DataFrame) -> tuple[Lookup, bool]:
    """Return the minimum node of each neighbourhood, and whether every component has converged to a star around it."""
    node, neighbour = F.col("node"), F.col("other")
    nodes = symmetric_edges.groupBy(node).agg(
        F.least(F.min(neighbour), node).alias("lowest"),
        ((F.min(neighbour) > node) | (F.count("*") == 1)).alias("centre_or_leaf"),
    )
    nodes, metrics = materialize_and_measure(
        nodes,
        size=estimate_size_bytes(nodes),
        unsettled=F.count_if(~F.col("centre_or_leaf")),
    )
    return (
        Lookup(nodes.select("node", "lowest"), "node", metrics["size"]),
        metrics["unsettled"] == 0,
    )


def _large_star(symmetric_edges: DataFrame, min_neighbours: Lookup) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood."""
    edges = symmetric_edges.filter(F.col("other") > F.col("node"))
    return (
        min_neighbours.join_to(edges, "inner", spread_by="other")
        .select("other", "lowest")
        .toDF("node", "other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    node = F.col("node")
    neighbour = F.col("other")
    min_node = F.col("lowest")
    min_neighbours = Lookup.of(
        edges.groupBy(node).agg(F.min(neighbour).alias("lowest")), "node"
    )
    joined_df = min_neighbours.join_to(edges, "inner", spread_by="other")
    return joined_df.select(
        F.when(neighbour == min_node, node).otherwise(neighbour), min_node
    ).toDF("node", "other")
