"""Connected components for grouping duplicates, given edges between distinct values."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    first,
    isnotnull,
    isnull,
    min_by,
    monotonically_increasing_id,
    struct,
)

from tenderlake.llm.batches import Columns, map_batches
from tenderlake.operators.components import find_component_roots
from tenderlake.operators.joins import skew_join
from tenderlake.sinks.scratch import materialize


def label_local_components(
    num_vertices: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each vertex in ``range(num_vertices)`` with the smallest vertex reachable through one task's edges."""
    labels = np.arange(num_vertices)
    while len(left):
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((compressed := labels[labels]) != labels).any():
            labels = compressed
        is_unmerged = labels[left] != labels[right]
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
    return labels


def _to_star_edges(edge_batches: list[pa.RecordBatch]) -> Columns:
    endpoints = np.array(
        [column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns]
    )
    vertices, local_ids = np.unique(endpoints, return_inverse=True)
    return (
        vertices,
        vertices[label_local_components(len(vertices), *local_ids.reshape(2, -1))],
    )


def find_connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root ``vertex`` to its component's smallest vertex (``root``), given a materialized edge list.

    Each task first contracts a bounded number of edges into star graphs. This removes the many duplicate and
    cycle-forming edges, leaving less work for the distributed steps.
    """

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _to_star_edges(buffer)
                buffer = []
        if buffer:
            yield _to_star_edges(buffer)

    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    star_edges = map_batches(
        edges.coalesce(num_partitions), contract_edges, "vertex long, root long"
    )
    return find_component_roots(star_edges).toDF(*star_edges.columns)


def build_distinct_vertices(
    df: DataFrame, id_column: str, *payload_columns: str
) -> DataFrame:
    """Deduplicate rows into one ``vertex`` per non-null ``digest``, with its row count (``copies``) and smallest id."""
    deduplicated = (
        df.filter(isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min(id_column).alias("first_id"),
            count("*").alias("copies"),
            *(first(column).alias(column) for column in payload_columns),
        )
    )
    return materialize(deduplicated.withColumn("vertex", monotonically_increasing_id()))


def with_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id`` (the smallest id in the component) and ``leads`` (true for one vertex per component)."""
    labelled = vertices.join(
        find_connected_components(edges), "vertex", "left"
    ).withColumn("root", coalesce("root", "vertex"))
    labelled = materialize(labelled)
    leaders = labelled.groupBy("root").agg(
        F.min("first_id").alias("component_id"),
        min_by("vertex", struct(isnull("first_id"), "first_id", "digest")).alias(
            "leader"
        ),
    )
    is_leader = col("vertex") == col("leader")
    return (
        skew_join(labelled, leaders, "root")
        .withColumn("leads", is_leader)
        .drop("root", "leader")
    )
