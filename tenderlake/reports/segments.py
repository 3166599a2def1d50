"""Reports comparing high-value and regular customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, when

from tenderlake.functions.labels import HIGH_VALUE, REGULAR, is_high_value
from tenderlake.functions.money import (
    cast_decimals_to_double,
    to_decimal_amount,
    mean_amount,
    safe_divide,
    sum_measures,
)
from tenderlake.functions.values import non_empty
from tenderlake.marts.customers import (
    ADDRESS_KEYS,
    aggregate_by_address,
    build_customer_rows,
    get_high_value_persons,
    segment_addresses,
    build_segmented_addresses,
    segmented_profiles,
)
from tenderlake.marts.rollup import PERSON_KEY, aggregate_account_spend
from tenderlake.marts.schemas import CUSTOMER_VALUE
from tenderlake.operators.joins import skew_join
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import open_lake

_SEGMENT = "customer_value_segment"


def segment_chart(customers: DataFrame) -> DataFrame:
    """Aggregate the customer mart by segment: row count, total value and unweighted mean of the row averages."""
    segments = customers.groupBy(_SEGMENT).agg(
        count("*").alias("total_customers"),
        F.sum(to_decimal_amount("total_payment_value")).alias("total_payment_value"),
        avg("avg_payment_value").alias("avg_payment_value"),
    )
    return cast_decimals_to_double(
        segments.orderBy(desc("total_payment_value"), _SEGMENT)
    )


def preferred_type_chart(customers: DataFrame) -> DataFrame:
    """Count the customer mart's high-value rows by preferred payment type."""
    by_type = customers.filter(is_high_value()).groupBy("preferred_payment_type")
    counts_df = by_type.agg(count("*").alias("total_customers"))
    return counts_df.orderBy(desc("total_customers"), "preferred_payment_type")


def behaviour_chart(spend: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate spend by customer mart segment and payment type. ``spend`` needs a person key and a payment type."""
    measures = sum_measures("payments", "total_payment_value")
    joined_df = skew_join(
        spend.filter(non_empty(PERSON_KEY)),
        get_high_value_persons(customers),
        PERSON_KEY,
    )
    segment = when(col("is_high_value"), HIGH_VALUE).otherwise(REGULAR).alias(_SEGMENT)
    derived_columns = {
        "avg_payment_value": mean_amount("total_payment_value", "payments"),
        "value_share": safe_divide(
            "total_payment_value",
            F.sum("total_payment_value").over(Window.partitionBy(_SEGMENT)),
        ),
    }
    totals_df = (
        joined_df.groupBy(segment, "payment_type")
        .agg(*measures)
        .withColumns(derived_columns)
    )
    return cast_decimals_to_double(totals_df.orderBy(_SEGMENT, "payment_type"))


def top_customers_table(customers: DataFrame, limit: int = 10) -> DataFrame:
    """Return the customer mart rows with the highest total payment value."""
    return CUSTOMER_VALUE.conform(
        customers.orderBy(desc("total_payment_value"), *ADDRESS_KEYS).limit(limit)
    )


def segment_contribution(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute the customer count and payment value per segment. A person is counted once per address."""
    return segment_chart(
        build_customer_rows(build_segmented_addresses(open_lake(spark, lake_dir)))
    )


def high_value_preferred_payment(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count high-value customer mart rows by preferred payment type, computed from the lake."""
    return preferred_type_chart(segmented_profiles(open_lake(spark, lake_dir)))


def segment_payment_behaviour(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute the payment count, value and value share per segment and payment type.

    A person is high-value if any of their addresses is.
    """
    accounts = materialize(
        aggregate_account_spend(open_lake(spark, lake_dir), ["payment_type"]).filter(
            non_empty(PERSON_KEY)
        )
    )
    return behaviour_chart(accounts, segment_addresses(aggregate_by_address(accounts)))


def top_spending_customers(
    spark: SparkSession, lake_dir: str, limit: int = 10
) -> DataFrame:
    """Return the customer mart rows with the highest total payment value, computed from the lake."""
    return top_customers_table(
        build_customer_rows(segmented_profiles(open_lake(spark, lake_dir))), limit
    )
