"""Tests for the Chosen Path similarity join, checked against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tenderlake.llm.chosen_path import ForestConfig, find_candidate_edges
from tenderlake.llm.graph import find_connected_components
from tenderlake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tenderlake.llm.queries import near_duplicate_groups
from tenderlake.llm.shingles import compute_minhash_sketches, build_shingle_sets
from tenderlake.session import session_options, create_small_df
from tests.compare import assert_rows, run_sql_definition, to_tuples
from tests.llm.corpus import (
    make_documents_df,
    reference_components,
    generate_text,
    smallest_id,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, min(len(words), 1)))
    }


def reference_duplicate_groups(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    return reference_components(
        len(rows),
        [(i, j) for (i, a), (j, b) in pairs if a and 4 * len(a & b) >= 3 * len(a | b)],
    )


def expected_dedup_rows(rows):
    component_ids = [
        smallest_id(rows[member][0] for member in group)
        for group in reference_duplicate_groups(rows)
    ]
    return [
        (doc_id, len(shingles(text)), root_id, doc_id == root_id)
        for (doc_id, text), root_id in zip(rows, component_ids)
    ]


def apply_random_edits(text, seed, num_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def first_words(text, count):
    return " ".join(text.split()[:count])


def make_edge_case_rows():
    base_text = generate_text("base", 44)
    chain_words = generate_text("chain", 400).split()
    long_text = generate_text("long", 60_000)
    texts = [
        None,
        "",
        " \t\n",
        " \t\n",
        "one",
        "ONE\n",
        "É",
        "é",
        "a b c d",
        "a b c d e",
        "a\xa0b",
        "a b",
        "x " * 900,
    ]
    # Sharing 30 of 40 shingles is exactly at the Jaccard threshold; 29 of 39 is just below it.
    texts += [
        base_text,
        first_words(base_text, 34),
        generate_text("other", 43),
        first_words(generate_text("other", 43), 33),
        "x " * 5,
    ]
    texts += [
        long_text,
        apply_random_edits(long_text, 1, 40),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
    ]
    rows = list(zip(range(len(texts), 0, -1), texts))
    return [
        *rows,
        rows[13],
        (None, base_text),
        (None, "nameless"),
        (None, "nameless"),
        (-5, "first"),
        (-5, "second"),
    ]


def test_edge_case_groups_match_brute_force(spark):
    assert_rows(
        find_near_duplicates(make_documents_df(spark, make_edge_case_rows())),
        expected_dedup_rows(make_edge_case_rows()),
    )


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = make_edge_case_rows()
    docs = make_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs).toArrow()
    groups = set(map(frozenset, reference_duplicate_groups(rows)))
    assert Counter(deduplicated["doc_id"].to_pylist()) == Counter(
        smallest_id(rows[i][0] for i in group) for group in groups
    )
    assert deduplicated.column_names == docs.columns and set(
        to_tuples(deduplicated)
    ) <= set(to_tuples(docs))


def test_dense_clusters_and_shared_passages_are_split_without_losing_edges(spark):
    base_text = generate_text("crowd", 120)
    passage = generate_text("passage", 60)
    texts = [apply_random_edits(base_text, seed, 1 + seed % 5) for seed in range(260)]
    texts += [f"{passage} {generate_text(seed, 40)}" for seed in range(150)]
    texts += [apply_random_edits(text, seed, 1) for seed, text in enumerate(texts[::7])]
    rows = list(enumerate(texts))
    with session_options(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}
    ):
        assert_rows(
            find_near_duplicates(
                make_documents_df(spark, rows), ForestConfig(leaf_size=24)
            ),
            expected_dedup_rows(rows),
        )


def test_candidate_edges_scale_linearly_with_cluster_size(spark):
    base_text = generate_text("crowd", 200)
    forest = ForestConfig()
    cluster_size = 1500
    minhashes = compute_minhash_sketches(
        build_shingle_sets(
            pa.array([f"{base_text} {n}" for n in range(cluster_size)]), 5
        ),
        forest.sketch_size,
    )
    sketches = create_small_df(
        spark,
        enumerate(row.tobytes() for row in minhashes),
        "vertex long, sketch binary",
    )
    edges = to_tuples(
        find_candidate_edges(sketches, forest).select("vertex", "tied_to")
    )
    assert len(edges) < 4 * forest.trees * cluster_size
    assert len(reference_components(cluster_size, edges)[0]) == cluster_size


def test_pairs_at_threshold_meet_configured_recall():
    forest, num_pairs = ForestConfig(recall=0.9), 600
    texts = [
        text
        for seed in range(num_pairs)
        for text in (generate_text(seed, 84), first_words(generate_text(seed, 84), 64))
    ]
    minhashes = compute_minhash_sketches(
        build_shingle_sets(pa.array(texts), 5), forest.sketch_size
    )
    batch = pa.record_batch(
        {
            "vertex": np.arange(len(texts)),
            "sketch": [row.tobytes() for row in minhashes],
        }
    )
    [(vertices, nodes)] = forest.plant([batch])
    colliding_pairs = {
        pair
        for (pair, _), count in Counter(zip(vertices.to_numpy() // 2, nodes)).items()
        if count == 2
    }
    assert (minhashes[::2] == minhashes[1::2]).mean() == pytest.approx(0.75, abs=0.01)
    assert (
        0.9 <= len(colliding_pairs) / num_pairs < 1
        and forest.trees < ForestConfig().trees
    )


def test_connected_components_merge_across_tasks(spark):
    vertices = random.Random(0).sample(range(60), 60)
    edges = [edge for edge in zip(vertices, vertices[1:]) if edge[0] % 29]
    roots = find_connected_components(
        create_small_df(spark, sorted(edges), "a long, b long"), links_per_task=15
    )
    assert_rows(
        roots,
        [
            (vertex, min(group))
            for vertex, group in enumerate(reference_components(60, edges))
            if vertex != min(group)
        ],
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_sample_corpus_groups_match_sql_definition(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.01")
    assert_rows(
        near_duplicate_groups(spark, corpus_dir),
        run_sql_definition("near_duplicate_groups", corpus_dir),
    )
