"""Near-duplicate document detection based on the similarity of word shingle sets.

Exact duplicates are first merged into one vertex. A Chosen Path join over MinHash sketches generates candidate edges,
which are verified on the full sets. Clusters are the connected components. Only candidate texts are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, octet_length, struct, when

from tenderlake.functions.values import text
from tenderlake.llm.batches import Columns, map_values, pack_binary
from tenderlake.llm.chosen_path import ForestConfig, find_candidate_edges
from tenderlake.llm.columns import WORD, with_columns_evaluated_once, digest
from tenderlake.llm.graph import build_distinct_vertices, with_components
from tenderlake.llm.membership import first_per_key, split_by_bloom_filter
from tenderlake.llm.set_verification import VerificationConfig, verify_candidate_edges
from tenderlake.llm.shingles import compute_minhash_sketches, build_shingle_sets
from tenderlake.operators.joins import skew_join
from tenderlake.sinks.scratch import materialize


def _with_digest(docs_df: DataFrame) -> DataFrame:
    """Wrap each record in a ``row`` struct and add its text ``digest``, which is null if the text has no words."""
    wrapped_df = docs_df.select(struct("*").alias("row"), "doc_id", text("text"))
    return with_columns_evaluated_once(
        wrapped_df, digest=when(col("text").rlike(WORD), digest(col("text")))
    )


def _compute_sketches(
    keyed_df: DataFrame, config: ForestConfig, shingle_size: int
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> Columns:
        sets = build_shingle_sets(texts, shingle_size)
        sketches = compute_minhash_sketches(sets, config.sketch_size)
        return list(map(len, sets)), pack_binary(
            sketches.ravel(), config.sketch_size * np.arange(len(sets) + 1)
        )

    sized_df = keyed_df.withColumn("n_bytes", octet_length("text"))
    keep_cols = ["doc_id", "digest", "n_bytes"]
    return materialize(
        map_values(
            sized_df,
            col("text"),
            sketch_batch,
            "n_shingles long, sketch binary",
            keep_cols,
        )
    )


def _cluster_texts(
    keyed_df: DataFrame, sketches_df: DataFrame, config: ForestConfig, shingle_size: int
) -> DataFrame:
    vertices_df = build_distinct_vertices(sketches_df, "doc_id", "n_bytes", "sketch")
    verify_config = VerificationConfig(
        config.threshold, shingle_size, block_size=2 * config.leaf_size
    )
    edges_df = verify_candidate_edges(
        find_candidate_edges(vertices_df, config), vertices_df, keyed_df, verify_config
    )
    return with_components(vertices_df.drop("n_bytes", "sketch"), edges_df)


def find_near_duplicates(
    docs_df: DataFrame, config: ForestConfig = ForestConfig(), shingle_size: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the cluster) and ``kept`` per row.

    Edges require a similarity at or above the threshold. A null text, or one without words, forms its own cluster.
    Clustering uses only the text, so duplicate rows get identical results. A null id becomes the component id, and is
    kept, only if the cluster has no non-null id.
    """
    keyed_df = _with_digest(docs_df)
    sketches_df = _compute_sketches(keyed_df, config, shingle_size)
    clusters_df = _cluster_texts(keyed_df, sketches_df, config, shingle_size).select(
        "digest", "component_id"
    )
    component = coalesce("component_id", "doc_id")
    return skew_join(sketches_df, clusters_df, "digest").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        component.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: ForestConfig = ForestConfig(), shingle_size: int = 5
) -> DataFrame:
    """Keep exactly one full row per :func:`find_near_duplicates` cluster, choosing one with the smallest id."""
    keyed_df = _with_digest(docs_df)
    clusters_df = _cluster_texts(
        keyed_df,
        _compute_sketches(keyed_df, config, shingle_size),
        config,
        shingle_size,
    )
    dupes_df = materialize(
        clusters_df.filter("copies > 1 OR NOT leads").select("digest", "leads")
    )
    candidates_df, unique_df = split_by_bloom_filter(
        keyed_df.drop("text"), dupes_df, "digest"
    )
    dedup_df = first_per_key(candidates_df, "digest", "doc_id").join(
        dupes_df.filter("NOT leads"), "digest", "left_anti"
    )
    return unique_df.select("row.*").union(dedup_df.select("row.*"))
