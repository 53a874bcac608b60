"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
is logarithmic in the longest path, the edge count never grows, and adjacency lists are never collected.
The root of a large component is a hot key, and is salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from tillwright.operators.joins import join_many_to_one
from tillwright.session import materialize, release_materialized


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes and nodes that have only self-loops are omitted.
    """
    endpoint_columns = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoint_columns).alias("high"), least(*endpoint_columns).alias("low")
    )
    edges = materialize(edges.filter(col("high") != col("low")))
    while not _is_star_forest(edges):
        previous_edges = edges
        large_star_edges = materialize(_large_star(edges))
        edges = materialize(_small_star(large_star_edges))
        release_materialized(previous_edges, large_star_edges)
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_many_to_one(edges, _min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_many_to_one(edges, _min_neighbours(edges, "high"), ["high"])
    child = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(child.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter((col("is_high") == 1) & (col("links") > 1)).isEmpty()
