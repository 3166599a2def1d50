"""The customer mart: spend and value segment per person and address.

Windows partitioned by person run only after aggregating by location and payment type. Their size therefore depends
on the number of locations and types, not on how many accounts, orders or payments a person has.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, struct, when, xxhash64

from tenderlake.functions.labels import (
    HIGH_VALUE,
    HIGH_VALUE_PERCENTILE,
    is_high_value,
    payment_preference_key,
    value_segment,
)
from tenderlake.functions.money import mean_amount, sum_measures
from tenderlake.functions.values import non_empty
from tenderlake.marts.cleaning import get_booked_payments
from tenderlake.marts.rollup import (
    PERSON_KEY,
    aggregate_account_spend,
    aggregate_order_spend_by_type,
    spend_measures,
)
from tenderlake.marts.schemas import CUSTOMER_VALUE
from tenderlake.operators.quantiles import Percentile, percentile
from tenderlake.operators.skew import combine_by_key, find_hot_keys
from tenderlake.sinks.folders import write_output
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import RawTables, open_lake

log = logging.getLogger(__name__)

ADDRESS_KEYS = (PERSON_KEY, "customer_city", "customer_state")


def with_owner_key(addresses: DataFrame) -> DataFrame:
    """Add ``owner``, the partition key for per-person windows. Unidentified customers get one key per location."""
    if "owner" in addresses.columns:
        return addresses
    return addresses.withColumn(
        "owner",
        struct(PERSON_KEY, when(~non_empty(PERSON_KEY), xxhash64(*ADDRESS_KEYS))),
    )


def aggregate_by_address(account_spend: DataFrame) -> DataFrame:
    """Aggregate account-level spend by person and address. Accounts without a person ID are grouped under ``''``."""
    return (
        account_spend.filter(isnotnull(PERSON_KEY))
        .groupBy(*ADDRESS_KEYS)
        .agg(*spend_measures())
    )


def aggregate_account_spend_by_type(
    raw: RawTables, orders: DataFrame | None = None, carry: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate spend by account and payment type, keeping order counts additive across types."""
    order_spend = aggregate_order_spend_by_type(
        get_booked_payments(raw["order_payments"])
    )
    return aggregate_account_spend(
        raw, ["payment_type"], orders=orders, per_order=order_spend, carry=carry
    )


def _build_profiles(spend_by_type: DataFrame, **person_aggregates: Column) -> DataFrame:
    """Build address profiles from spend that is already partitioned by ``owner``.

    Both windows and the aggregation between them reuse that partitioning. ``person_aggregates`` adds aggregates over
    all of a person's addresses, computed in the second window.
    """
    payment_type_total = F.sum("total_payment_value").over(
        Window.partitionBy("owner", "payment_type")
    )
    spend_with_preference = spend_by_type.withColumn(
        "preference", payment_preference_key(payment_type_total)
    )
    addresses = spend_with_preference.groupBy("owner", *ADDRESS_KEYS).agg(
        *spend_measures(), F.min("preference").alias("preference")
    )
    person_window = Window.partitionBy("owner")
    preferred_type = F.min("preference").over(person_window)["payment_type"]
    person_metrics = {
        name: aggregate.over(person_window)
        for name, aggregate in person_aggregates.items()
    }
    return addresses.withColumns(
        {"preferred_payment_type": preferred_type, **person_metrics}
    ).drop("preference", "owner")


def build_address_profiles(spend_by_type: DataFrame) -> DataFrame:
    """Return :func:`aggregate_by_address` totals plus each person's highest-spend payment type across addresses."""
    address_spend_by_type = (
        spend_by_type.filter(isnotnull(PERSON_KEY))
        .groupBy(*ADDRESS_KEYS, "payment_type")
        .agg(*spend_measures())
    )
    return _build_profiles(with_owner_key(address_spend_by_type).repartition("owner"))


def build_profiles_from_payments(
    payment_details: DataFrame, payment_count: int | None = None
) -> DataFrame:
    """Compute :func:`build_address_profiles` in one shuffle from materialized payments already joined to customers.

    Passing ``payment_count`` avoids an extra scan during hot key detection. Each address also gets its person's
    ``known_addresses`` count and the ``largest_total`` among those addresses, which avoids a shuffle in the geo mart.
    """

    def aggregate_spend(df: DataFrame) -> DataFrame:
        return df.groupBy("owner", *ADDRESS_KEYS, "payment_type").agg(*spend_measures())

    measures = {
        "payments": lit(1),
        "total_orders": col("first_of_order").cast("int"),
        "total_payment_value": col("payment_value"),
        "max_installments": col("payment_installments"),
    }
    spend = payment_details.filter(isnotnull(PERSON_KEY)).withColumns(measures)
    is_hot = find_hot_keys(spend, PERSON_KEY, payment_count).is_hot(PERSON_KEY)
    spend_by_type = combine_by_key(
        with_owner_key(spend), "owner", is_hot, aggregate_spend
    )
    return _build_profiles(
        spend_by_type,
        known_addresses=count("*"),
        largest_total=F.max("total_payment_value"),
    )


def compute_customer_threshold(
    addresses: DataFrame, method: str = "exact"
) -> Percentile:
    """Compute the high-value threshold over the address totals of identified persons."""
    threshold = percentile(
        addresses.filter(non_empty(PERSON_KEY)),
        "total_payment_value",
        HIGH_VALUE_PERCENTILE,
        method,
    )
    log.info(
        "High-value customer threshold (%s, %d customers): %s",
        method,
        threshold.count,
        threshold.value,
    )
    return threshold


def with_segment(addresses: DataFrame, threshold: Decimal) -> DataFrame:
    """Add or renew ``customer_value_segment``. It is null for the spend of unidentified customers.

    Addresses that carry their person's ``largest_total`` also learn whether that is a ``high_value_person``.
    """
    if "largest_total" in addresses.columns:
        has_high_value_address = (
            value_segment(col("largest_total"), threshold) == HIGH_VALUE
        )
        addresses = addresses.withColumn(
            "high_value_person", non_empty(PERSON_KEY) & has_high_value_address
        )
    segment = value_segment(col("total_payment_value"), threshold)
    return addresses.withColumn(
        "customer_value_segment", when(non_empty(PERSON_KEY), segment)
    )


def segment_addresses(addresses: DataFrame, method: str = "exact") -> DataFrame:
    """Materialize address totals, compute their high-value threshold and assign each a segment."""
    materialized = materialize(addresses)
    return with_segment(
        materialized, compute_customer_threshold(materialized, method).value
    )


def build_segmented_addresses(raw: RawTables, method: str = "exact") -> DataFrame:
    """Build segmented address totals for queries that do not need the preferred payment type."""
    return segment_addresses(aggregate_by_address(aggregate_account_spend(raw)), method)


def segmented_profiles(raw: RawTables, method: str = "exact") -> DataFrame:
    """Build segmented address totals with the preferred payment type."""
    return segment_addresses(
        build_address_profiles(aggregate_account_spend_by_type(raw)), method
    )


def build_customer_rows(addresses: DataFrame) -> DataFrame:
    """Return one row per identified person and address (the customer mart's grain), with the average payment."""
    identified_addresses = addresses.filter(non_empty(PERSON_KEY))
    return identified_addresses.withColumn(
        "avg_payment_value", mean_amount("total_payment_value", "payments")
    )


def get_high_value_persons(addresses: DataFrame) -> DataFrame:
    """Return distinct persons with an address in the high-value segment, flagged with ``is_high_value``."""
    return (
        addresses.filter(is_high_value())
        .select(PERSON_KEY)
        .distinct()
        .withColumn("is_high_value", lit(True))
    )


def preferred_payment(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each person's highest-spend payment type. Null and ``''`` person IDs are included."""
    account_spend = aggregate_account_spend(
        open_lake(spark, lake_dir), ["payment_type"]
    )
    spend_by_type = account_spend.groupBy(PERSON_KEY, "payment_type").agg(
        *sum_measures("total_payment_value")
    )
    preferred_type = F.min(payment_preference_key(col("total_payment_value")))[
        "payment_type"
    ]
    return spend_by_type.groupBy(PERSON_KEY).agg(
        preferred_type.alias("preferred_payment_type")
    )


def customer_value_mart(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str | None = None,
    method: str = "exact",
) -> DataFrame:
    """Build and write the customer mart. A person with several addresses gets one row and segment per address."""
    customers = build_customer_rows(
        segmented_profiles(open_lake(spark, lake_dir), method)
    )
    return write_output(
        CUSTOMER_VALUE.conform(customers), CUSTOMER_VALUE.name, output_dir
    )


def customer_value_mart_approx(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the customer mart segmented by an approximate threshold, and log that threshold."""
    return CUSTOMER_VALUE.conform(
        build_customer_rows(segmented_profiles(open_lake(spark, lake_dir), "approx"))
    )
