"""Spending tiers derived by k-means clustering on the logarithm of each person's total spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    greatest,
    least,
    lit,
    log,
)

from tenderlake.functions.money import cast_decimals_to_double
from tenderlake.marts.rollup import aggregate_person_spend
from tenderlake.operators.quantiles import exact_percentiles
from tenderlake.session import create_small_df
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import open_lake

START_PERCENTILES = (20, 50, 80, 95)
MAX_ITERATIONS = 20


def _compute_tier_stats(totals: DataFrame, centroids: Sequence[Column]) -> DataFrame:
    """Assign each distinct total to its nearest centroid and return per-tier statistics. Ties go to the lower tier."""
    log_spend = col("x")
    spend = col("total_payment_value")
    person_count = col("count")
    distances = array(*(F.abs(log_spend - centroid) for centroid in centroids))
    tier = array_position(distances, array_min(distances)).cast("int").alias("tier")
    # Clamp the mean so that a tier of identical values has exactly that value as its centroid.
    centroid = least(
        greatest(
            F.sum(log_spend * person_count) / F.sum(person_count), F.min(log_spend)
        ),
        F.max(log_spend),
    )
    tier_stats = totals.groupBy(tier).agg(
        centroid.alias("centre"),
        F.sum(person_count).alias("total_customers"),
        F.min(spend).alias("min_total"),
        F.max(spend).alias("max_total"),
        F.sum(spend * person_count).alias("total_payment_value"),
    )
    return cast_decimals_to_double(tier_stats)


def customer_value_tiers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Cluster persons with positive spend into up to four tiers, as an alternative to a fixed percentile threshold.

    Each iteration aggregates the distinct totals into one row per tier. Stops early once assignments converge.
    """
    spend = aggregate_person_spend(open_lake(spark, lake_dir))
    positive_spend = materialize(
        spend.filter("total_payment_value > 0").select("total_payment_value")
    )
    totals = materialize(
        positive_spend.groupBy("total_payment_value")
        .count()
        .withColumn("x", log("total_payment_value"))
    )
    initial_percentiles = exact_percentiles(
        positive_spend, "total_payment_value", START_PERCENTILES
    )
    centroids = [log(lit(percentile.value)) for percentile in initial_percentiles]

    membership = None
    for _ in range(MAX_ITERATIONS):
        tier_stats = _compute_tier_stats(totals, centroids)
        tiers = sorted(tier_stats.collect())
        previous_membership = membership
        membership = [
            (tier.tier, tier.total_customers, tier.min_total) for tier in tiers
        ]
        if membership == previous_membership:
            break
        for tier in tiers:
            centroids[tier.tier - 1] = lit(tier.centre)
    return create_small_df(spark, tiers, tier_stats.schema.toDDL())
