"""Tests for the customer spend forecast, using holdout months and small synthetic datasets."""

import math

import numpy as np
import pytest

from tenderlake.errors import UsageError
from tenderlake.models.future_value import customer_future_value
from tests.compare import assert_rows, run_sql_definition, to_tuples
from tests.lakes import write_purchases_lake

HISTORY = [
    (f"u{index}", "AA", timestamp, 10 * index - 20, 1)
    for index in range(12)
    for timestamp in [
        "2024-03-01",
        "2024-12-31 23:59:59",
        "2025-01-01",
        "2025-06-30 23:59:59",
    ][: 1 + index % 4]
]


def run_forecast(spark, lake_dir, purchases):
    scores_df = customer_future_value(spark, write_purchases_lake(lake_dir, purchases))
    return dict(to_tuples(scores_df.select("customer_unique_id", "expected_value")))


def test_period_spend_matches_sql_and_forecasts_are_finite_and_non_negative(
    spark, odd_lake
):
    scores = customer_future_value(spark, odd_lake).toArrow()
    assert_rows(
        scores.drop_columns("expected_value"),
        run_sql_definition("half_year_spend", odd_lake),
    )
    forecasts = scores["expected_value"].to_numpy()
    assert np.isfinite(forecasts).all() and (forecasts >= 0).all()


def test_forecast_outperforms_previous_half_year_baseline(spark, data_dir, tmp_path):
    scores = (
        customer_future_value(spark, str(data_dir / "sf0.1"), str(tmp_path))
        .toArrow()
        .to_pandas()
    )

    def rank_by(column):
        return scores.sort_values(
            [column, "customer_unique_id"], ascending=[False, True]
        )

    def mae(df, column):
        return (df[column] - df.actual_value).abs().mean()

    decile_size = math.ceil(len(scores) / 10)
    non_outliers = rank_by("history_value")[math.ceil(len(scores) / 100) :]
    top_spend = [
        rank_by(column).actual_value[:decile_size].sum()
        for column in ("expected_value", "history_value")
    ]
    assert top_spend[0] >= 0.85 * top_spend[1]
    assert non_outliers.expected_value.sum() == pytest.approx(
        non_outliers.actual_value.sum(), rel=0.3
    )
    assert mae(non_outliers, "expected_value") <= 0.8 * mae(
        non_outliers, "recent_value"
    )

    totals = scores.expected_value.sum(), scores.actual_value.sum()
    overall_metrics = (
        None,
        len(scores),
        *totals,
        mae(scores, "expected_value"),
        mae(scores, "recent_value"),
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "quality")).where("min_orders IS NULL"),
        [overall_metrics],
    )


def test_purchases_on_or_after_cutoff_do_not_leak_into_forecast(spark, tmp_path):
    holdout = [
        (customer, "AA", day, 5000, 1)
        for customer in ("u1", "u7", "new")
        for day in ("2025-07-01", "2026-02-01", "")
    ]
    baseline = run_forecast(spark, tmp_path / "without", HISTORY)
    assert len(baseline) == 12 and min(baseline.values()) > 0
    assert run_forecast(spark, tmp_path / "with", HISTORY + holdout) == baseline


def test_cold_start_forecast_repeats_observed_order_count(spark, tmp_path):
    purchases = [
        (customer, "AA", "2025-05-01", 10, 1) for customer in ("once", "twice", "twice")
    ]
    assert run_forecast(spark, tmp_path, purchases) == pytest.approx(
        {"once": 10, "twice": 20}
    )


def test_rejects_zero_month_forecast_horizon(spark, empty_lake):
    with pytest.raises(UsageError):
        customer_future_value(spark, empty_lake, months=0)
