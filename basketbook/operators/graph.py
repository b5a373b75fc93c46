"""Connected components, based on Kiveris et al., "Connected Components in MapReduce and Beyond"."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketbook.operators.joins import lookup
from basketbook.sources.workspace import materialize


def component_roots(links: DataFrame, one: str, other: str) -> DataFrame:
    """Map each linked `node` to its `root`, the lowest id in its connected component.

    Root nodes are omitted. Edges are reconnected to lower ids until every component is a star; the
    iteration count is roughly logarithmic in the longest path. Each iteration is materialized, so
    the query plan stays short and an executor failure recomputes at most that iteration.
    """
    edges = materialize(
        links.filter(F.col(one) != F.col(other)).select(
            F.greatest(one, other).alias("high"), F.least(one, other).alias("low")
        )
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))


def _get_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's higher-id neighbours to the lowest id in its neighbourhood."""
    edges_with_min = lookup(edges, _get_min_neighbours(edges, "low"), "low")
    return edges_with_min.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to its lowest-id neighbour."""
    edges_with_min = lookup(edges, _get_min_neighbours(edges, "high"), "high", "inner")
    node = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return edges_with_min.select(
        node.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    nodes = (
        edges.unpivot([], ["high", "low"], "end", "node")
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("end") == "high").alias("has_lower"),
        )
    )
    return nodes.filter(F.col("has_lower") & (F.col("degree") > 1)).isEmpty()
