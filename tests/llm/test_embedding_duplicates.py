"""Tests for product-quantised similarity search, checked against brute-force cosine similarity."""

import math

import numpy as np
import pyarrow as pa

from tenderlake.llm.embedding_duplicates import (
    find_embedding_duplicates,
    measure_recall,
)
from tenderlake.llm.vector_index import VectorIndex, Vectors
from tests.compare import assert_rows
from tests.llm.corpus import reference_components, table
from tests.metrics import measured


def make_embeddings_df(spark, rows, element_type="float"):
    return table(spark, rows, f"vec_id long, embedding array<{element_type}>")


def units(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosines(vectors, cosines, rng):
    """Return a random vector at the given cosine similarity to each input unit vector."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = units(
        orthogonal - vectors * (orthogonal * vectors).sum(1, keepdims=True)
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def test_search_has_high_recall_and_no_links_below_threshold(spark):
    rng = np.random.default_rng(0)
    base_vectors = units(rng.normal(size=(1500, 48)))
    neighbours = make_vectors_at_cosines(
        base_vectors[:600], rng.uniform(0.87, 0.93, 600), rng
    )
    cluster = make_vectors_at_cosines(
        np.tile(base_vectors[-1], (500, 1)), rng.uniform(0.97, 1, 500), rng
    )
    vectors = np.vstack([base_vectors, neighbours, cluster, cluster[:50]]).astype(
        np.float32
    )
    adjacency = units(vectors.astype(float)) @ units(vectors.astype(float)).T >= 0.9
    true_links = adjacency.sum(1) - 1
    true_groups = reference_components(
        len(vectors), zip(*np.nonzero(np.triu(adjacency)))
    )

    result = find_embedding_duplicates(
        make_embeddings_df(spark, enumerate(vectors.tolist())),
        sample_rows=1200,
        block_rows=128,
    )
    result = result.toArrow().sort_by("vec_id")
    links = result["n_links"].to_numpy()
    components = result["component_id"].to_pylist()
    assert (links <= true_links).all()
    assert links[:600].sum() / true_links[:600].sum() >= 0.95
    assert links[-550:].sum() / true_links[-550:].sum() >= 0.999 and set(
        components[-550:]
    ) == {1499}
    assert all(
        component in group
        for component, group in zip(components, true_groups, strict=True)
    )


def test_dense_cluster_links_are_counted_without_pairwise_comparison(spark):
    rng = np.random.default_rng(2)
    base_vectors = units(rng.normal(size=(200, 32)))
    cluster = make_vectors_at_cosines(
        np.tile(base_vectors[0], (6000, 1)), rng.uniform(0.99, 1, 6000), rng
    )
    vectors = np.vstack([base_vectors, cluster]).astype(np.float32)
    with measured(spark) as metrics:
        result = find_embedding_duplicates(
            make_embeddings_df(spark, enumerate(vectors.tolist())),
            sample_rows=1000,
            block_rows=64,
        )
    expected = [
        (i, 0, i, True) if 0 < i < 200 else (i, 6000, 0, i == 0)
        for i in range(len(vectors))
    ]
    assert_rows(result, expected)
    # Pairwise comparison would shuffle each vector in the cluster to 2 * 6000 / 64 tiles.
    assert metrics["shuffled"] < 30 * vectors.nbytes


def test_measure_recall_compares_every_fiftieth_vector_against_all(spark):
    rows = [(i, np.eye(4)[i % 4].tolist()) for i in range(120)] + [(150, None)]
    link_counts_df = table(
        spark,
        [(0, 29), (1, 0), (50, 29), (100, 0), (150, 0)],
        "vec_id long, n_links long",
    )
    assert (
        measure_recall(make_embeddings_df(spark, rows), link_counts_df, block_rows=2)
        == 2 / 3
    )


def test_lookup_table_filter_keeps_close_pairs_with_few_false_positives():
    rng = np.random.default_rng(1)
    vectors = units(rng.normal(size=(2000, 32))).astype(np.float32)
    index = VectorIndex.fit(Vectors(pa.array(vectors.tolist())), 2000, 0.9, 0.99)
    list_ids, codes, errors = index.encode(vectors)
    members = np.flatnonzero(list_ids[:, 0] == 0)
    queries = make_vectors_at_cosines(
        vectors[members], np.full(len(members), 0.9), rng
    ).astype(np.float32)
    is_candidate = index.may_be_within(
        math.sqrt(0.2), queries, 0, codes[members], errors[members]
    )
    assert is_candidate.diagonal().all() and is_candidate.sum() < 1.5 * len(members)
    assert 1 < index.probes < len(index.centroids) / 2


def test_handles_edge_case_vectors(spark):
    singletons = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0],
        [-1.0, 0.0, 0.0, 0.0],
    ]
    rows = [
        *enumerate(singletons),
        (20, [0.0, -0.0]),
        (21, [1.0, math.nan]),
        (None, [0.0, 5.0, 0.0]),
    ]
    # The cosine similarity of the first two vectors is exactly 0.9.
    rows += [
        (30, [1.0, 0.0, 0.0, 0.0]),
        (31, [9.0, 3.0, 3.0, 1.0]),
        (31, [9.0, 3.0, 3.0, 1.0]),
    ]
    rows += [(41, [1e300, 1e300]), (40, [1e-300, 1e-300]), (None, [2.0, 2.0])]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(singletons)), 20, 21, None)
    ]
    expected += [(30, 2, 30, True), (31, 2, 30, False), (31, 2, 30, False)]
    expected += [(40, 2, 40, True), (41, 2, 40, False), (None, 2, 40, False)]
    assert_rows(
        find_embedding_duplicates(make_embeddings_df(spark, rows, "double")), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(make_embeddings_df(spark, [])).count() == 0
