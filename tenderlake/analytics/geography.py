"""Geocoded revenue by zip prefix and contiguous campaign zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, when

from tenderlake.functions.money import cast_decimals_to_double, sum_measures
from tenderlake.functions.values import non_empty, parse_double, read_zip, text
from tenderlake.marts.customers import (
    aggregate_by_address,
    get_high_value_persons,
    segment_addresses,
)
from tenderlake.marts.rollup import PERSON_KEY, aggregate_account_spend
from tenderlake.operators.proximity import with_cluster
from tenderlake.operators.quantiles import rank_values, ranked_percentile
from tenderlake.session import run_concurrently
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import RawTables, open_lake

_MICRODEGREES = 1_000_000


def compute_zip_coordinates(geolocation: DataFrame) -> DataFrame:
    """Return ``lat`` and ``lng`` per zip prefix as the lower medians of distinct valid points (robust to outliers)."""
    points = geolocation.select(
        read_zip("geolocation_zip_code_prefix").alias("zip_prefix"),
        parse_double("geolocation_lat").alias("lat"),
        parse_double("geolocation_lng").alias("lng"),
    ).distinct()
    valid_points = points.filter(
        "zip_prefix IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180 AND (lat != 0 OR lng != 0)"
    )
    axes = ["lat", "lng"]
    ranked = rank_values(
        valid_points.unpivot("zip_prefix", axes, "axis", "degrees"),
        "degrees",
        ["zip_prefix", "axis"],
    )
    by_axis = ranked.withColumns(
        {axis: when(col("axis") == axis, col("degrees")) for axis in axes}
    )
    return by_axis.groupBy("zip_prefix").agg(
        *(ranked_percentile(axis, 50).alias(axis) for axis in axes)
    )


def aggregate_by_zip(raw: RawTables) -> DataFrame:
    """Aggregate customers, high-value customers and spend per zip prefix, using each account's smallest valid zip."""
    raw_customers = raw["customers"].filter(non_empty("customer_id"))
    zips = raw_customers.groupBy(text("customer_id")).agg(
        F.min(read_zip("customer_zip_code_prefix")).alias("zip_prefix")
    )
    accounts = materialize(
        aggregate_account_spend(raw).join(zips, "customer_id", "left")
    )
    person_zip_spend = accounts.groupBy("zip_prefix", PERSON_KEY).agg(
        *sum_measures("total_payment_value")
    )
    return (
        person_zip_spend.filter(isnotnull("zip_prefix"))
        .join(
            get_high_value_persons(segment_addresses(aggregate_by_address(accounts))),
            PERSON_KEY,
            "left",
        )
        .groupBy("zip_prefix")
        .agg(
            count_if(non_empty(PERSON_KEY)).alias("total_customers"),
            count_if("is_high_value").alias("high_value_customer_count"),
            *sum_measures("total_payment_value"),
        )
    )


def _geocode_zip_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    raw = open_lake(spark, lake_dir)
    coordinates, totals = run_concurrently(
        spark,
        [
            lambda: compute_zip_coordinates(raw["geolocation"]),
            lambda: aggregate_by_zip(raw),
        ],
    )
    return coordinates.join(totals, "zip_prefix", "right")


def zip_revenue_map(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return payment value and high-value customer count per zip prefix, with coordinates where available."""
    return cast_decimals_to_double(_geocode_zip_totals(spark, lake_dir))


def high_value_campaign_zones(
    spark: SparkSession, lake_dir: str, reach_degrees: float = 0.05
) -> DataFrame:
    """Cluster zips with high-value customers by transitively linking those within ``reach_degrees`` on both axes."""

    def to_microdegrees(axis: str) -> Column:
        return (col(axis).cast("decimal(9,6)") * _MICRODEGREES).cast("long")

    zips = _geocode_zip_totals(spark, lake_dir).filter(
        isnotnull("lat") & (col("high_value_customer_count") > 0)
    )
    points = materialize(
        zips.withColumns({"x": to_microdegrees("lng"), "y": to_microdegrees("lat")})
    )
    # Zip prefixes have five digits, so this window holds at most 100,000 rows.
    zone_window = Window.partitionBy("zone")
    zones = with_cluster(points, round(reach_degrees * _MICRODEGREES), "zone").select(
        "zip_prefix",
        F.min("zip_prefix").over(zone_window).alias("zone_id"),
        count("*").over(zone_window).alias("zone_zips"),
        F.sum("total_payment_value").over(zone_window).alias("zone_payment_value"),
    )
    return cast_decimals_to_double(zones)
