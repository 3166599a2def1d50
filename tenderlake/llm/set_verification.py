"""Verify candidate edges using exact Jaccard similarity on the full shingle sets.

Candidates are grouped into connected components. Shuffling each text once to its component is far cheaper than
shuffling two texts per pair, and comparing all pairs in a component also finds edges that candidate generation missed.

Large components are split into blocks, each with a copy of the component's most central text (the hub). Texts connected
to the hub already share a cluster, so only the rest are compared across blocks, in tiles of two blocks each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tenderlake.llm.batches import Columns, map_groups
from tenderlake.llm.graph import find_connected_components, label_local_components
from tenderlake.llm.membership import join_texts_by_digest
from tenderlake.llm.shingles import build_shingle_sets, find_similar_pairs
from tenderlake.operators.joins import skew_join
from tenderlake.sinks.scratch import materialize

# For block sizing, a text's weight is its size in bytes divided by this value, with a minimum of 1.
_BYTES_PER_WEIGHT = 16 * 1024


@dataclass(frozen=True)
class VerificationConfig:
    """Similarity settings for verifying edges, and the block size measured in texts of typical length."""

    threshold: float
    shingle_words: int
    block_size: int

    def _anchors(self, batch: pa.RecordBatch, bounds: np.ndarray) -> np.ndarray:
        """For each row, return the index of the first row in its group that is reachable through verified edges."""
        edges = [
            np.add(
                find_similar_pairs(
                    build_shingle_sets(batch["text"][start:end], self.shingle_words),
                    self.threshold,
                ),
                start,
            )
            for start, end in pairwise(bounds)
        ]
        return label_local_components(len(batch), *np.hstack(edges))

    def check_blocks(
        self, batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[Columns]:
        """Yield verified edges within blocks, each vertex's hub connectivity, and the texts that tiles may need."""
        anchors = self._anchors(batch, bounds)
        reaches_hub = np.isin(
            anchors, anchors[batch["is_hub"].to_numpy(zero_copy_only=False)]
        )
        texts = batch["text"].take(
            pa.array(np.arange(len(batch)), mask=batch["blocks"].to_numpy() == 1)
        )
        yield batch["vertex"], batch["vertex"].take(anchors), batch["root"], batch[
            "weight"
        ], reaches_hub, texts

    def check_tiles(
        self, batch: pa.RecordBatch, bounds: np.ndarray
    ) -> Iterator[Columns]:
        """Yield verified edges within tiles."""
        yield batch["vertex"], batch["vertex"].take(self._anchors(batch, bounds))


def _block_count(condition: Column, block_size: int) -> Column:
    return ceil(F.sum(when(condition, col("weight"))) / block_size)


def _assign_block(block_count_col: str) -> Column:
    return pmod(xxhash64("vertex"), col(block_count_col))


def _build_blocks(
    edges: DataFrame, vertices: DataFrame, texts: DataFrame, block_size: int
) -> DataFrame:
    """Assign each candidate text to a ``block`` of its component ``root``, replicating the hub to every block."""
    weight = greatest(col("n_bytes") / _BYTES_PER_WEIGHT, lit(1.0)).alias("weight")
    members = materialize(
        edges.groupBy("vertex")
        .agg(F.sum("mates").alias("mates"))
        .join(
            find_connected_components(edges.select("vertex", "tied_to")),
            "vertex",
            "left",
        )
        .join(vertices, "vertex")
        .select(
            "vertex",
            coalesce("root", "vertex").alias("root"),
            "mates",
            "digest",
            weight,
        )
    )
    components = members.groupBy("root").agg(
        _block_count(lit(True), block_size).alias("blocks"),
        F.max(struct("mates", "vertex"))["vertex"].alias("hub"),
    )
    is_hub = col("vertex") == col("hub")
    enriched = materialize(
        skew_join(members, components, "root")
        .withColumn("is_hub", is_hub)
        .drop("hub", "mates")
    )
    block_ids = when(col("is_hub"), sequence(lit(0), col("blocks") - 1)).otherwise(
        array(_assign_block("blocks"))
    )
    return join_texts_by_digest(texts, enriched).withColumn("block", explode(block_ids))


def _build_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Pair each block of texts not connected to the hub with every block in its component, as (``low``, ``high``)."""
    reaches_hub = col("settled")
    num_unmatched_blocks = col("loose_blocks")
    block_counts = members.groupBy("root").agg(
        _block_count(~reaches_hub, block_size).alias("loose_blocks"),
        _block_count(reaches_hub, block_size).alias("settled_blocks"),
    )
    block_id = when(
        reaches_hub, num_unmatched_blocks + _assign_block("settled_blocks")
    ).otherwise(_assign_block("loose_blocks"))
    num_tiles = when(reaches_hub, num_unmatched_blocks).otherwise(
        num_unmatched_blocks + col("settled_blocks")
    )
    return (
        skew_join(
            members, block_counts.filter(num_unmatched_blocks > 0), "root", "inner"
        )
        .withColumn("other", explode(sequence(lit(0), num_tiles - 1)))
        .select(
            "root",
            least(block_id, "other").alias("low"),
            greatest(block_id, "other").alias("high"),
            "vertex",
            "text",
        )
    )


def verify_candidate_edges(
    edges: DataFrame, vertices: DataFrame, texts: DataFrame, config: VerificationConfig
) -> DataFrame:
    """Return edges (``vertex``, ``tied_to``) with the same connectivity as exact comparison within each component."""
    edge_schema = "vertex long, tied_to long"
    blocks = _build_blocks(edges, vertices, texts, config.block_size)
    block_schema = (
        f"{edge_schema}, root long, weight double, settled boolean, text string"
    )
    block_results = materialize(
        map_groups(blocks, ["root", "block"], config.check_blocks, block_schema)
    )
    tiles = _build_tiles(block_results.filter(isnotnull("text")), config.block_size)
    tile_edges = materialize(
        map_groups(tiles, ["root", "low", "high"], config.check_tiles, edge_schema)
    )
    return (
        block_results.select(*tile_edges.columns)
        .union(tile_edges)
        .filter("vertex != tied_to")
    )
