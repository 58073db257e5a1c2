"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected components in MapReduce and beyond". A step never adds edges and
needs only a per-node minimum and a join, so no adjacency list is ever collected in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.sources.workspace import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node in two-column ``pairs`` that reaches a smaller node."""
    edges = materialize(_canonical_edges(pairs, *map(F.col, pairs.columns)).distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "component")


def _canonical_edges(pairs: DataFrame, src: Column, dst: Column) -> DataFrame:
    high = F.greatest(src, dst)
    low = F.least(src, dst)
    return pairs.filter(src != dst).select(high.alias("high"), low.alias("low"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(edges.groupBy("high").agg(F.min("low")).toDF("node", "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges), F.col("low") == F.col("node"), "left")
    return materialize(
        _canonical_edges(joined, F.col("high"), F.coalesce("least", "low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = _min_neighbours(edges)
    joined = edges.join(min_neighbours, F.col("high") == F.col("node"))
    rewired_edges = _canonical_edges(joined, F.col("low"), F.col("least"))
    return materialize(rewired_edges.union(min_neighbours).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").count() == 0
