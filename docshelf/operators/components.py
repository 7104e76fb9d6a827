"""Connected components of a graph given as an edge list.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014. Even a long chain of n nodes converges in
roughly log(n) iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docshelf.operators.joins import join_lookup
from docshelf.session import checkpoint


def connected_components(edge_list: DataFrame, *scope: str) -> DataFrame:
    """Label each linked ``id`` with the smallest id in its component, as ``group_id``.

    An edge (``id``, ``group_id``) connects two ids with the same ``scope`` column values, if any.
    """
    pairs = edge_list.selectExpr(
        *scope, "greatest(id, group_id) AS high", "least(id, group_id) AS low"
    )
    edges = checkpoint(pairs.where("high != low").distinct())
    while not _is_star_forest(edges, scope):
        edges = checkpoint(_small_star(_large_star(edges, scope), scope))
    roots = edges.selectExpr(*scope, "low AS id", "low AS group_id").distinct()
    return edges.selectExpr(*scope, "high AS id", "low AS group_id").unionByName(roots)


def _with_min_neighbour(
    edges: DataFrame, scope: tuple[str, ...], endpoint: str
) -> DataFrame:
    """Add ``lowest``, the smallest lower neighbour of the given ``endpoint`` of each edge."""
    min_neighbours = edges.groupBy(*scope, F.col("high").alias(endpoint)).agg(
        F.min("low").alias("lowest")
    )
    return join_lookup(edges, min_neighbours, [*scope, endpoint], "left")


def _large_star(edges: DataFrame, scope: tuple[str, ...]) -> DataFrame:
    """Connect each node's higher neighbours to its minimum neighbour."""
    with_min = _with_min_neighbour(edges, scope, "low")
    return with_min.selectExpr(
        *scope, "high", "coalesce(lowest, low) AS low"
    ).distinct()


def _small_star(edges: DataFrame, scope: tuple[str, ...]) -> DataFrame:
    """Connect each node and its lower neighbours to its minimum neighbour."""
    with_min = _with_min_neighbour(edges, scope, "high")
    new_edges = with_min.selectExpr(
        *scope, "if(low = lowest, high, low) AS high", "lowest AS low"
    )
    return new_edges.distinct()


def _is_star_forest(edges: DataFrame, scope: tuple[str, ...]) -> bool:
    """Check for convergence: every node with a lower neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        *scope, "stack(2, high, true, low, false) AS (node, is_high)"
    )
    nodes = endpoints.groupBy(*scope, "node").agg(
        F.expr("any(is_high) AND count(*) > 1 AS unsettled")
    )
    return nodes.where("unsettled").isEmpty()
