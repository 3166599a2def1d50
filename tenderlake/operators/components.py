"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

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

from tenderlake.operators.joins import skew_join
from tenderlake.operators.skew import find_hot_keys
from tenderlake.sinks.scratch import make_alternating_materializer


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    """Return the ``smallest`` neighbour of each node that has a lower-id neighbour, keyed by ``join_key``."""
    return edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("smallest")
    )


def _run_star_iteration(edges: DataFrame) -> DataFrame:
    """Run one large-star step followed by one small-star step."""
    # Large star: replace the lower endpoint of each edge with that endpoint's smallest lower-id neighbour, if any.
    large_star_edges = skew_join(
        edges, _find_min_neighbours(edges, "low"), "low"
    ).select("high", coalesce("smallest", "low").alias("low"))
    # Small star: connect each node and its other lower-id neighbours to its smallest neighbour.
    needs_rewiring = col("low") != col("smallest")
    with_min_neighbour = skew_join(
        large_star_edges,
        _find_min_neighbours(large_star_edges, "high"),
        "high",
        hot=find_hot_keys(edges, "high"),
    )
    return with_min_neighbour.select(
        when(needs_rewiring, col("low")).otherwise(col("high")).alias("high"),
        col("smallest").alias("low"),
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("downwards", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("downwards").alias("downwards"), count("*").alias("degree")
    )
    return degrees.filter("downwards = 1 AND degree > 1").count() == 0


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to the smallest id in its component (``root``).

    Iterates until every component is a star around its smallest id. The iteration count is logarithmic in the length
    of a chain, the edge count never grows, and no node's neighbours are collected into a single task.
    """
    checkpoint = make_alternating_materializer(edge_list.sparkSession)
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("high"),
        least(*edge_list.columns).alias("low"),
    )
    edges = checkpoint(edges.filter("high != low"))
    while not _is_star_forest(edges):
        edges = checkpoint(_run_star_iteration(edges))
    return edges.toDF("node", "root")


def with_component(
    nodes: DataFrame, node_col: str, edges: DataFrame, component_col: str
) -> DataFrame:
    """Add ``component_col``, the smallest id in each node's connected component. Expects one row per node."""
    roots = find_component_roots(edges).toDF(node_col, component_col)
    return nodes.join(roots, node_col, "left").withColumn(
        component_col, coalesce(component_col, node_col)
    )
