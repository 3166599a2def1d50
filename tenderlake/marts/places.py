"""The geo mart: totals per person and address, rolled up by state and city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from tenderlake.functions.labels import is_high_value
from tenderlake.functions.money import mean_amount, sum_measures
from tenderlake.functions.values import non_empty
from tenderlake.marts.customers import build_segmented_addresses, with_owner_key
from tenderlake.marts.rollup import PERSON_KEY, SPEND_MEASURES
from tenderlake.marts.schemas import GEO_PAYMENTS
from tenderlake.sinks.folders import write_output
from tenderlake.sources.lake import RawTables, open_lake

LOCATION_KEYS = ("customer_state", "customer_city")


def _aggregate_per_person(
    addresses: DataFrame, precomputed_column: str, aggregate: Column
) -> Column:
    """Aggregate over all of a person's addresses, reusing ``precomputed_column`` if present to avoid a shuffle."""
    return (
        col(precomputed_column)
        if precomputed_column in addresses.columns
        else aggregate.over(Window.partitionBy("owner"))
    )


def with_weight(addresses: DataFrame) -> DataFrame:
    """Add ``weight``: the person's address count, or 1 for unidentified customers."""
    address_count = _aggregate_per_person(addresses, "known_addresses", count("*"))
    return with_owner_key(addresses).withColumn(
        "weight", when(non_empty(PERSON_KEY), address_count).otherwise(1)
    )


def apply_address_weights(addresses: DataFrame) -> DataFrame:
    """Multiply payment counts and totals by the person's address count, matching the published mart's definition.

    This overcounts persons with several addresses, but existing dashboards depend on these figures.
    Multiplying reproduces them without duplicating rows.
    """
    weighted_measures = {
        measure: col(measure) * col("weight")
        for measure in ("payments", "total_payment_value")
    }
    return with_weight(addresses).withColumns(weighted_measures)


def aggregate_by_location(addresses: DataFrame) -> DataFrame:
    """Aggregate segmented addresses by known state and city. A person is high-value if any of their addresses is."""
    has_high_value_address = _aggregate_per_person(
        addresses, "high_value_person", bool_or(is_high_value())
    )
    addresses_with_state = (
        with_owner_key(addresses)
        .withColumn("high_value_person", has_high_value_address)
        .filter(non_empty("customer_state"))
    )
    return addresses_with_state.groupBy(*LOCATION_KEYS).agg(
        count("*").alias("total_customers"),
        *sum_measures(*SPEND_MEASURES),
        mean_amount(F.sum("total_payment_value"), F.sum("payments")).alias(
            "avg_payment_value"
        ),
        count_if("high_value_person").alias("high_value_customer_count"),
    )


def build_weighted_location_totals(raw: RawTables, method: str = "exact") -> DataFrame:
    """Build the weighted totals per location, as published in the geo mart."""
    return aggregate_by_location(
        apply_address_weights(build_segmented_addresses(raw, method))
    )


def geo_payment_summary(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str | None = None,
    method: str = "exact",
) -> DataFrame:
    """Build and write the geo mart: customers, orders, weighted payment value and high-value customers per city."""
    location_totals = build_weighted_location_totals(open_lake(spark, lake_dir), method)
    return write_output(
        GEO_PAYMENTS.conform(location_totals), GEO_PAYMENTS.name, output_dir
    )


def geo_payment_summary_corrected(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the per-city summary with each payment counted once, so totals reconcile with actual revenue."""
    return GEO_PAYMENTS.conform(
        aggregate_by_location(build_segmented_addresses(open_lake(spark, lake_dir)))
    )
