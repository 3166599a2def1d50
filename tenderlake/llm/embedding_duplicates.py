"""Near-duplicate detection for embeddings by cosine similarity, using a product-quantised index.

Identical vectors are deduplicated first. Each distinct vector is then encoded into one inverted list and probes
several. Lists are split into tiles of bounded size to spread skewed lists across tasks. Within a tile, table lookups
select candidates and exact cosine similarity verifies them. Tiles return link counts and a spanning forest, never the
full set of pairs.

A dense cluster of near-duplicates would still take quadratic time. However, the vectors close to a centroid (the
list's core) are all linked by the triangle inequality, so they are counted and compared only with non-core vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from tenderlake.functions.money import total
from tenderlake.llm.batches import (
    Columns,
    map_batches,
    map_groups,
    pack_binary,
    unpack_binary,
)
from tenderlake.llm.columns import digest
from tenderlake.llm.graph import (
    build_distinct_vertices,
    label_local_components,
    with_components,
)
from tenderlake.llm.membership import bounded_sample
from tenderlake.llm.vector_index import VectorIndex, Vectors
from tenderlake.operators.joins import skew_join, union_all
from tenderlake.sinks.scratch import materialize

_QUERIES_PER_STRIP = 256


@dataclass(frozen=True)
class _TileSearch:
    index: VectorIndex
    threshold: float

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows = np.arange(len(batch) + 1)
            vectors = Vectors(batch["embedding"])
            points = vectors.units(rows[:-1], self.index.width)
            lists, codes, errors = self.index.encode(points)
            is_core = self.index.in_core(points, lists[:, 0], self.threshold) & (
                vectors.lengths == self.index.length
            )
            probed = pa.ListArray.from_arrays(rows * lists.shape[1], lists.ravel())
            yield *batch.columns, lists[:, 0], is_core, probed, pack_binary(
                codes.ravel(), rows * codes.shape[1]
            ), errors

    def _links(self, tile: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of linked members and queries. A pair that occurs in two lists is emitted only once."""
        is_member = tile["codes"].is_valid().to_numpy(zero_copy_only=False)
        members = np.flatnonzero(is_member)
        queries = np.flatnonzero(~is_member)
        encoded = tile.filter(is_member)
        if not len(members):
            return
        vectors = Vectors(tile["embedding"])
        vertices = tile["vertex"].to_numpy()
        home_lists = tile["home"].to_numpy()
        codes = unpack_binary(encoded["codes"])[0].reshape(len(members), -1)
        errors = encoded["error"].to_numpy()
        probes = np.zeros((len(members), len(self.index.centroids)), bool)
        np.put_along_axis(
            probes,
            encoded["lists"].flatten().to_numpy().reshape(len(members), -1),
            True,
            1,
        )

        radius = math.sqrt(2 - 2 * self.threshold)
        for start in range(0, len(queries), _QUERIES_PER_STRIP):
            query_batch = queries[start : start + _QUERIES_PER_STRIP]
            points = vectors.units(query_batch, self.index.width)
            is_candidate = self.index.may_be_within(
                radius, points, home_lists[members[0]], codes, errors
            )
            is_candidate &= (vertices[members, None] > vertices[query_batch]) | ~probes[
                :, home_lists[query_batch]
            ]
            member_mask = is_candidate.any(1)
            query_mask = is_candidate.any(0)
            left = members[member_mask]
            right = query_batch[query_mask]
            linked = np.nonzero(
                is_candidate[np.ix_(member_mask, query_mask)]
                & (vectors.cosines(left, right) >= self.threshold)
            )
            yield left[linked[0]], right[linked[1]]

    def compare(self, batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        for start, end in pairwise(bounds):
            tile = batch.slice(start, end - start)
            copies = tile["copies"].to_numpy()
            counts = np.zeros(len(tile), np.int64)
            roots = np.arange(len(tile))
            for left, right in self._links(tile):
                np.add.at(counts, left, copies[right])
                np.add.at(counts, right, copies[left])
                roots = label_local_components(len(tile), roots[left], roots[right])[
                    roots
                ]
            linked = np.flatnonzero(counts)
            yield tile["vertex"].take(linked), tile["vertex"].take(
                roots[linked]
            ), counts[linked]


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(
        vector, lambda value: isnotnull(value) & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _build_tiles(encoded: DataFrame, block_rows: int) -> DataFrame:
    """Pair every member block of a list with every query block, unless both are core blocks (negative ids)."""
    queries = encoded.withColumn("list", explode("lists")).drop(
        "lists", "codes", "error"
    )
    is_member = col("home") == col("list")
    in_core = is_member & col("is_core")
    block_filters = {
        "member_blocks": is_member & ~in_core,
        "query_blocks": ~in_core,
        "core_blocks": in_core,
    }
    count_exprs = (
        ceil(count_if(condition) / block_rows).alias(name)
        for name, condition in block_filters.items()
    )
    # Safe to broadcast: there is one row per list, and the sample size bounds the number of lists.
    block_counts = broadcast(queries.groupBy("list").agg(*count_exprs))

    def assign_tiles(df: DataFrame, block_col: str, other_col: str) -> DataFrame:
        vertex_hash = xxhash64("vertex")
        core_blocks = col("core_blocks")
        block = when(in_core, -1 - pmod(vertex_hash, core_blocks)).otherwise(
            pmod(vertex_hash, col(f"{block_col}s"))
        )
        first = when(in_core, 0).otherwise(-core_blocks)
        last = col(f"{other_col}s") - 1
        other_blocks = explode(when(first <= last, sequence(first, last)))
        return (
            df.join(block_counts, "list")
            .withColumn(block_col, block)
            .withColumn(other_col, other_blocks)
            .drop(*block_filters)
        )

    members = assign_tiles(
        encoded.withColumn("list", col("home")), "member_block", "query_block"
    )
    return union_all([members, assign_tiles(queries, "query_block", "member_block")])


def _build_core_edges(encoded: DataFrame) -> DataFrame:
    core = encoded.filter("is_core")
    core_stats = core.groupBy("home").agg(
        F.min("vertex").alias("tied_to"), F.sum("copies").alias("rows")
    )
    link_count = (col("rows") - col("copies")).alias("links")
    return core.join(broadcast(core_stats), "home").select(
        "vertex", "tied_to", link_count
    )


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    sample_rows: int = 50_000,
    block_rows: int = 4096,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` (the group's smallest id) and ``kept`` for each ``embedding``.

    Two rows are linked if the index finds the pair and their cosine similarity is at least ``threshold``. The index is
    trained on at most ``sample_rows`` vectors but contains every vector. It probes enough lists to achieve ``recall``
    for pairs at the threshold, with higher recall for closer pairs. Set ``sample_rows`` to 20 * sqrt(row count).

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are vectors of
    different lengths. Duplicate rows link to each other. A null id is used as the component id, and is kept, only if
    the group has no other id.
    """
    vector = col("embedding")
    key = when(_is_finite_nonzero(vector), digest(vector))
    keyed = materialize(vectors.select("vec_id", vector, key.alias("digest")))
    vertices = build_distinct_vertices(keyed, "vec_id", "embedding")
    sample = (
        bounded_sample(vertices, "digest", sample_rows)
        .toArrow()
        .sort_by("digest")["embedding"]
        .combine_chunks()
    )
    search = _TileSearch(
        VectorIndex.fit(Vectors(sample), vertices.count(), threshold, recall), threshold
    )

    unencoded = vertices.select("vertex", "copies", "embedding")
    encoding_schema = StructType.fromDDL(
        "home int, is_core boolean, lists array<int>, codes binary, error float"
    )
    encoded = materialize(
        map_batches(
            unencoded, search.encode, StructType([*unencoded.schema, *encoding_schema])
        )
    )
    keys = ["list", "member_block", "query_block"]
    schema = "vertex long, tied_to long, links long"
    edges = materialize(
        map_groups(
            _build_tiles(encoded, block_rows), keys, search.compare, schema
        ).union(_build_core_edges(encoded))
    )

    link_counts = edges.groupBy("vertex").agg(F.sum("links").alias("links"))
    components = with_components(
        vertices.drop("embedding").join(link_counts, "vertex", "left"),
        edges.select("vertex", "tied_to"),
    )
    component_id = coalesce("component_id", "vec_id")
    return skew_join(keyed, components, "digest").select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def measure_recall(
    vectors: DataFrame,
    results: DataFrame,
    threshold: float = 0.9,
    sample_every: int = 50,
    block_rows: int = 4096,
) -> float:
    """Return link recall for the vectors whose id is divisible by ``sample_every``, or 1 if they have no true links.

    The sampled vectors are compared with all rows by brute force, so this costs far more than the search itself.
    """

    def count_links(batch: pa.RecordBatch, bounds: np.ndarray) -> Iterator[Columns]:
        embeddings = Vectors(batch["embedding"])
        query_mask = batch["asks"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(bounds):
            queries, candidates = (
                start + np.flatnonzero(mask[start:end])
                for mask in (query_mask, ~query_mask)
            )
            query_batches = np.array_split(
                queries, 1 + len(queries) // _QUERIES_PER_STRIP
            )
            yield (
                [
                    np.count_nonzero(
                        embeddings.cosines(query_batch, candidates) >= threshold
                    )
                    for query_batch in query_batches
                ],
            )

    is_query = col("vec_id") % sample_every == 0
    valid_vectors = vectors.filter(_is_finite_nonzero(col("embedding"))).select(
        "vec_id", "embedding"
    )
    valid_vectors = materialize(
        valid_vectors.withColumn("ticket", xxhash64(monotonically_increasing_id()))
    )
    query_count, row_count = valid_vectors.agg(count_if(is_query), count("*")).first()
    block_counts = {
        "query_block": 1 + query_count // block_rows,
        "row_block": 1 + row_count // block_rows,
    }

    def assign_tiles(df: DataFrame, block_col: str, other_col: str) -> DataFrame:
        assigned = df.withColumns(
            {
                block_col: pmod("ticket", lit(block_counts[block_col])),
                "asks": lit(block_col == "query_block"),
            }
        )
        return assigned.withColumn(
            other_col, explode(sequence(lit(0), lit(block_counts[other_col] - 1)))
        )

    tiles = union_all(
        [
            assign_tiles(valid_vectors.filter(is_query), *block_counts),
            assign_tiles(valid_vectors, *reversed(block_counts)),
        ]
    )
    match_count = (
        map_groups(tiles, list(block_counts), count_links, "links long")
        .agg(total("links"))
        .first()[0]
    )
    true_links = match_count - query_count
    return (
        results.filter(is_query).agg(total("n_links")).first()[0] / true_links
        if true_links > 0
        else 1.0
    )
