"""The Chosen Path similarity join (Christiani, Pagh and Sivertsen, ICDE 2018) over MinHash sketches.

Each tree node samples 1/threshold sketch positions on average and partitions its members by their MinHash token at
each one. A similar pair therefore shares one path on average at any depth, while dissimilar pairs are separated.
Small nodes are compared exhaustively, and independent trees raise recall to the target.

Large nodes are randomly split into small chunks, which are also compared exhaustively to estimate each member's
similarity to the whole node. A member similar to much of the node belongs to a dense cluster of near-duplicates that
branching cannot split, so it is linked within its chunk and pruned from the tree. Chunks differ between nodes, so the
cluster is connected in linear time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, isnotnull, pmod, xxhash64

from tenderlake.llm import binomial
from tenderlake.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    lengths_to_offsets,
    offsets_to_parent_indices,
    mix64,
    unpack_binary,
)
from tenderlake.llm.graph import label_local_components
from tenderlake.llm.shingles import TOKEN_TYPE
from tenderlake.operators.joins import union_all
from tenderlake.operators.skew import find_hot_keys
from tenderlake.sinks.scratch import materialize

# Number of tree levels traversed between two shuffles.
_LEVELS_PER_HOP = 3
# The recall target holds for pairs that reach a small node within this depth and degrades slowly beyond it.
_PLANNED_DEPTH = 2 * _LEVELS_PER_HOP
# A member similar to at least this fraction of its chunk is treated as part of a dense cluster.
_HOT_NODE_FRACTION = 1 / 8


@dataclass(frozen=True)
class ForestConfig:
    """Similarity search settings. ``recall`` is the probability of finding a pair exactly at the threshold."""

    threshold: float = 0.75
    recall: float = 0.9999
    sketch_size: int = 128
    leaf_size: int = 128

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.leaf_size > 1
            and self.min_agreement > 0
        ):
            raise ValueError(
                "Need a threshold in (0, 1], a recall in (0, 1), a sketch that allows both, and leaves"
            )

    @cached_property
    def min_agreement(self) -> int:
        """Minimum matching tokens for a candidate pair. This cutoff uses a tenth of the false negative budget."""
        miss_budget = (1 - self.recall) / 10
        return next(
            k
            for k in count()
            if binomial.binomial_cdf(k, self.sketch_size, self.threshold) > miss_budget
        )

    def _survival(self, match_fraction: float) -> float:
        """Return the probability that a pair with this match fraction shares a node in one tree at the planned depth."""
        fractional_part, integer_part = math.modf(1 / self.threshold)
        survival_prob = 1.0
        for _ in range(_PLANNED_DEPTH):
            split_prob = 1 - match_fraction * survival_prob
            survival_prob = 1 - split_prob**integer_part * (
                1 - fractional_part + fractional_part * split_prob
            )
        return survival_prob

    @cached_property
    def trees(self) -> int:
        """Minimum number of trees that meets the recall target, given that all trees share one sketch per document."""
        match_counts = range(self.min_agreement, self.sketch_size + 1)
        match_probs = np.array(
            [
                binomial.probability(k, self.sketch_size, self.threshold)
                for k in match_counts
            ]
        )
        miss_probs = np.array(
            [1 - self._survival(k / self.sketch_size) for k in match_counts]
        )
        return next(
            num_trees
            for num_trees in count(1)
            if match_probs @ (1 - miss_probs**num_trees) >= self.recall
        )

    def _tokens(self, batch: pa.RecordBatch) -> np.ndarray:
        return (
            unpack_binary(batch["sketch"])[0]
            .view(TOKEN_TYPE)
            .reshape(-1, self.sketch_size)
        )

    def _descend(
        self, members: np.ndarray, nodes: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Follow every chosen path for one hop. A node id is the hash of its path and seeds its random choices."""
        for _ in range(_LEVELS_PER_HOP):
            branch_offsets = lengths_to_offsets(
                (1 / self.threshold + mix64(nodes) / 2.0**64).astype(np.int64)
            )
            parents = offsets_to_parent_indices(branch_offsets)
            choices = mix64(
                nodes[parents]
                + (np.arange(len(parents)) - branch_offsets[parents] + 1).astype(
                    np.uint64
                )
            )
            members = members[parents]
            nodes = mix64(
                choices ^ tokens[members, choices % np.uint64(self.sketch_size)]
            )
        return members, nodes.view(np.int64)

    def plant(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield each vertex paired with every node it reaches in one hop from the roots."""
        roots = mix64(np.arange(1, self.trees + 1, dtype=np.uint64))
        for batch in batches:
            row_indices = np.repeat(np.arange(len(batch)), self.trees)
            members, nodes = self._descend(
                row_indices, np.tile(roots, len(batch)), self._tokens(batch)
            )
            yield batch["vertex"].take(members), nodes

    def visit(self, batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        """Compare all sketches within each chunk. Yield the edges, then the next nodes of the unpruned members."""
        tokens = self._tokens(batch)
        vertices = batch["vertex"]
        sizes = np.diff(bounds)
        ends = np.repeat(bounds[1:], sizes)
        pairs = [np.empty((2, 0), np.int64)]
        left = np.arange(len(batch))
        for offset in range(1, sizes.max()):
            left = left[left + offset < ends[left]]
            matches = left[
                (tokens[left] == tokens[left + offset]).sum(1, dtype=np.uint16)
                >= self.min_agreement
            ]
            pairs.append(np.stack([matches, matches + offset]))
        pairs = np.hstack(pairs)

        degrees = np.bincount(pairs.ravel(), minlength=len(batch))
        linked = np.flatnonzero(degrees)
        nulls = pa.nulls(len(linked))
        roots = label_local_components(len(batch), *pairs)[linked]
        yield vertices.take(linked), vertices.take(roots), degrees[linked], nulls, nulls

        active = np.flatnonzero(
            (batch["chunks"].to_numpy() > 1)
            & (degrees < _HOT_NODE_FRACTION * np.repeat(sizes, sizes))
        )
        members, nodes = self._descend(
            active, batch["node"].to_numpy().view(np.uint64)[active], tokens
        )
        nulls = pa.nulls(len(members))
        yield vertices.take(members), nulls, nulls, nodes, batch["sketch"].take(members)


def _chunk_shared_nodes(paths: DataFrame, leaf_size: int) -> DataFrame:
    """Drop single-member nodes and add each member's ``chunk`` and its node's number of ``chunks``.

    Regular nodes are counted with a window in one shuffle. Hot nodes are counted separately to avoid task skew.
    """
    hot_nodes = sorted(map(int, find_hot_keys(paths, "node").values))
    is_hot = col("node").isin(hot_nodes)
    counted = paths.filter(~is_hot).withColumn(
        "count", F.count("*").over(Window.partitionBy("node"))
    )
    if hot_nodes:
        hot_paths = paths.filter(is_hot)
        counted = counted.unionByName(
            hot_paths.join(broadcast(hot_paths.groupBy("node").count()), "node")
        )
    shared = (
        counted.filter("count > 1")
        .withColumn("chunks", ceil(col("count") / leaf_size))
        .drop("count")
    )
    return shared.withColumn("chunk", pmod(xxhash64("node", "vertex"), col("chunks")))


def find_candidate_edges(sketches: DataFrame, forest: ForestConfig) -> DataFrame:
    """Return edges (``vertex``, ``tied_to``) connecting vertices with similar sketches, without listing every pair.

    ``mates`` is the number of sketches similar to the vertex's in the chunk that produced the edge.
    """

    def compare_chunks(members: DataFrame) -> DataFrame:
        schema = "vertex long, tied_to long, mates long, node long, sketch binary"
        return materialize(map_groups(members, ["node", "chunk"], forest.visit, schema))

    # Most paths end in a single-member node after the first hop, so join the sketches only after dropping those.
    sketches = sketches.select("vertex", "sketch")
    paths = materialize(map_batches(sketches, forest.plant, "vertex long, node long"))
    hops = [
        compare_chunks(
            _chunk_shared_nodes(paths, forest.leaf_size).join(sketches, "vertex")
        )
    ]
    while (
        paths := hops[-1].filter(isnotnull("node")).select("vertex", "node", "sketch")
    ).count():
        hops.append(compare_chunks(_chunk_shared_nodes(paths, forest.leaf_size)))
    return (
        union_all(hops)
        .filter(isnotnull("tied_to"))
        .select("vertex", "tied_to", "mates")
    )
