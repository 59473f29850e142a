"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostrum.operators.joins import lookup_join
from rostrum.sources.scratch import Workspace


def connected_components(input_edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(node, root)`` for each non-root node in the ``(node, other)`` edge list.

    The root is the minimum node of its component. A node's edges are only aggregated or joined,
    never collected, so there is no limit on its degree.
    """
    edges = input_edges.select(
        F.greatest("node", "other").alias("high"), F.least("node", "other").alias("low")
    )
    edges = workspace.store(edges.filter("high > low").distinct())
    while not _is_forest_of_stars(edges):
        large_star_edges = workspace.store(_large_star(edges))
        workspace.discard(edges)
        edges = workspace.store(_small_star(large_star_edges))
        workspace.discard(large_star_edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup_join(edges, _min_neighbours(edges, "low"), "low")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup_join(edges, _min_neighbours(edges, "high"), "high", "inner")
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(high.alias("high"), F.col("least").alias("low")).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return True if no node has two smaller neighbours, or both a smaller and a larger one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    neighbour_counts = endpoints.groupBy("node").agg(
        (F.sum("is_high") + 1 - F.min("is_high")).alias("ties")
    )
    return neighbour_counts.filter("ties > 1").count() == 0
