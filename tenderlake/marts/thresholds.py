"""The 80th-percentile thresholds that define high-value payments and high-value customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderlake.functions.values import non_empty
from tenderlake.marts.customers import aggregate_by_address, compute_customer_threshold
from tenderlake.marts.payments import payment_threshold
from tenderlake.marts.rollup import PERSON_KEY, aggregate_account_spend
from tenderlake.operators.quantiles import Percentile
from tenderlake.session import run_concurrently, create_small_df
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import open_lake


def _compute_thresholds(spark: SparkSession, lake_dir: str, method: str) -> DataFrame:
    raw = open_lake(spark, lake_dir)
    totals = (
        aggregate_by_address(aggregate_account_spend(raw))
        .filter(non_empty(PERSON_KEY))
        .select(PERSON_KEY, "total_payment_value")
    )

    def get_customer_threshold() -> Percentile:
        # Materialize only for the exact method, which may need several passes. The sketch reads its input once.
        return compute_customer_threshold(
            materialize(totals) if method == "exact" else totals, method
        )

    thresholds = run_concurrently(
        spark, [lambda: payment_threshold(raw, method), get_customer_threshold]
    )
    rows = [
        (measure, threshold.count, float(threshold.value), threshold.at_or_above)
        for measure, threshold in zip(("payment", "customer"), thresholds)
    ]
    return create_small_df(
        spark,
        rows,
        "measure string, value_count bigint, threshold double, high_value_count bigint",
    )


def high_value_thresholds(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return both exact thresholds, each with the total value count and the count at or above the threshold."""
    return _compute_thresholds(spark, lake_dir, "exact")


def high_value_thresholds_approx(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return both thresholds, each approximated in a single pass, with exact value counts."""
    return _compute_thresholds(spark, lake_dir, "approx").drop("high_value_count")
