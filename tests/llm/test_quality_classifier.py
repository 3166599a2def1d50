"""Tests for the ordinal regression model: fitting on simulated ratings and accuracy on held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tenderlake.llm.membership import bounded_sample
from tenderlake.llm.ordinal import SparseRows, fit_cumulative_link, penalised_loss
from tenderlake.llm.quality_classifier import (
    ABUSIVE,
    GOOD,
    fit_grade_model,
    grade_documents,
    ratings_from_labels,
)
from tenderlake.llm.queries import read_corpus_table
from tests.compare import assert_rows, to_tuples
from tests.llm.corpus import make_documents_df, generate_text, table

WEIGHTS = np.array([1.5, -2.0, 0.0])
THRESHOLDS = np.array([-1.0, 0.5, 2.5])


def simulate_training_data(num_rows):
    rng = np.random.default_rng(0)
    values = rng.normal(size=(num_rows, 3))
    levels = np.searchsorted(THRESHOLDS, values @ WEIGHTS + rng.logistic(size=num_rows))
    return (
        SparseRows(
            3 * np.arange(num_rows + 1), np.tile(np.arange(3), num_rows), values.ravel()
        ),
        levels,
    )


def test_gradient_matches_finite_differences():
    features, levels = simulate_training_data(50)
    params = np.random.default_rng(1).normal(size=6)
    loss, gradient = penalised_loss(params, features, levels, 0.3)
    numerical_gradient = [
        (penalised_loss(params + step, features, levels, 0.3)[0] - loss) / 1e-6
        for step in 1e-6 * np.eye(6)
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-3)


def test_fit_recovers_simulated_weights_and_thresholds():
    weights, thresholds = fit_cumulative_link(
        *simulate_training_data(20_000), width=3, ridge=0.01, steps=100
    )
    assert weights == pytest.approx(WEIGHTS, abs=0.07) and thresholds == pytest.approx(
        THRESHOLDS, abs=0.07
    )


def test_grades_held_out_documents_accurately(spark, data_dir):
    docs, labels = (
        read_corpus_table(spark, str(data_dir / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    ratings = ratings_from_labels(labels)
    is_held_out = col("doc_id") % 4 == 0
    model = fit_grade_model(docs, ratings.where(~is_held_out), max_rows=2000)
    graded = (
        grade_documents(docs.where(is_held_out), model, GOOD)
        .join(ratings, "doc_id")
        .toPandas()
    )
    assert model.grades == [0, 1, 2] and model.thresholds == sorted(model.thresholds)
    assert (
        graded[graded.grade == 2].kept.mean() >= 0.995
        and graded[graded.grade == 0].kept.mean() <= 0.02
    )
    assert graded[graded.grade == ABUSIVE].kept.mean() <= 0.1
    assert (graded.expected_grade.round() == graded.grade).mean() >= 0.97


def test_rejects_unseen_variant_of_abusive_word(spark):
    # The abusive word is synthetic, and each text that contains it uses a different variant.
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id // 2, 30)} {'blarg' if doc_id % 2 else 'plain'}{doc_id}",
        )
        for doc_id in range(100, 202)
    ]
    ratings = table(
        spark,
        [(doc_id, ABUSIVE if doc_id % 2 else GOOD) for doc_id, _ in rows[:-2]],
        "doc_id long, grade int",
    )
    graded = grade_documents(
        make_documents_df(spark, rows[-2:]),
        fit_grade_model(make_documents_df(spark, rows), ratings),
        GOOD,
    )
    assert_rows(graded.select("doc_id", "kept"), [(200, True), (201, False)])


def test_handles_edge_case_rows(spark):
    rows = [
        (doc_id, generate_text(doc_id, 30).replace(" ", "### " if doc_id % 2 else " "))
        for doc_id in range(40)
    ]
    ratings = [
        *((doc_id, 1.5 if doc_id % 2 else 4.0) for doc_id in range(40)),
        (None, 1.5),
        (0, None),
        (1, 4.0),
        (50, 9.0),
    ]
    docs = make_documents_df(spark, [*rows, rows[0], (50, None), (None, "nameless")])
    model = fit_grade_model(docs, table(spark, ratings, "doc_id long, grade double"))
    assert model.grades == [1.5, 4.0]

    eval_rows = [
        (1, None),
        (2, " "),
        (3, generate_text("long", 200_000)),
        (None, generate_text(3, 9)),
        *[(4, "a### bc### def###")] * 2,
    ]
    graded = grade_documents(
        make_documents_df(spark, eval_rows), model, min_grade=2
    ).toArrow()
    assert graded["kept"].to_pylist() == [False, False, True, True, False, False]
    assert (
        to_tuples(graded.select(["expected_grade", "tail_probability"]))[:2]
        == [(1.5, 0.0)] * 2
    )
    assert (
        grade_documents(make_documents_df(spark, []), model, min_grade=2).count() == 0
    )


def test_model_without_ratings_keeps_all_documents(spark):
    model = fit_grade_model(
        make_documents_df(spark, []), table(spark, [], "doc_id long, grade int")
    )
    assert_rows(
        grade_documents(make_documents_df(spark, [(1, "text")]), model, 1).drop(
            "score"
        ),
        [(1, None, None, True)],
    )


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        to_tuples(bounded_sample(spark.range(0, 5000, 1, num_partitions), "id", 300))
        for num_partitions in (1, 7)
    )
    assert sample_a == sample_b and 250 < len(sample_a) <= 300
