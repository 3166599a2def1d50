"""Regional reports on revenue, lost revenue and growth opportunities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    row_number,
    when,
    zeroifnull,
)

from tenderlake.functions.labels import is_high_value, is_unfulfilled
from tenderlake.functions.money import (
    cast_decimals_to_double,
    to_decimal_amount,
    mean_amount,
    safe_divide,
    sum_measures,
    total,
)
from tenderlake.functions.values import non_empty
from tenderlake.marts.cleaning import get_booked_payments, deduplicate_orders
from tenderlake.marts.customers import aggregate_by_address, build_segmented_addresses
from tenderlake.marts.places import (
    LOCATION_KEYS,
    build_weighted_location_totals,
    apply_address_weights,
)
from tenderlake.marts.rollup import (
    PERSON_KEY,
    aggregate_account_spend,
    aggregate_order_spend,
)
from tenderlake.marts.schemas import GEO_PAYMENTS
from tenderlake.operators.quantiles import percentile
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import open_lake


def states_chart(places: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top states by payment value from the city summary."""
    states = places.groupBy("customer_state").agg(
        F.sum(to_decimal_amount("total_payment_value")).alias("total_payment_value")
    )
    return cast_decimals_to_double(
        states.orderBy(desc("total_payment_value"), "customer_state").limit(limit)
    )


def cities_chart(places: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top cities by high-value customer count from the city summary."""
    cities = places.select(
        *LOCATION_KEYS, "high_value_customer_count", "total_payment_value"
    )
    return cast_decimals_to_double(
        cities.orderBy(desc("high_value_customer_count"), *LOCATION_KEYS).limit(limit)
    )


def opportunity_table(places: DataFrame) -> DataFrame:
    """Add revenue per customer to the city summary."""
    revenue_per_customer = mean_amount("total_payment_value", "total_customers").alias(
        "revenue_per_customer"
    )
    return cast_decimals_to_double(
        places.select(*GEO_PAYMENTS.columns, revenue_per_customer).orderBy(
            desc("total_payment_value"), *LOCATION_KEYS
        )
    )


def under_optimised_table(
    places: DataFrame, payments: DataFrame, percent: float = 80
) -> DataFrame:
    """Filter the materialized city summary to cities with many customers and a below-average booked payment value."""
    is_high_volume = (
        col("total_customers") >= percentile(places, "total_customers", percent).value
    )
    is_below_mean = (
        col("avg_payment_value")
        < payments.agg(mean_amount(F.sum("payment_value"), count("*"))).scalar()
    )
    return GEO_PAYMENTS.conform(places.filter(is_high_volume & is_below_mean)).orderBy(
        desc("total_customers"), *LOCATION_KEYS
    )


def state_preference_chart(spend: DataFrame) -> DataFrame:
    """Rank payment types by share of each state's value. Accepts any spend data with state and payment type columns."""
    by_state_and_type = spend.filter(non_empty("customer_state")).groupBy(
        "customer_state", "payment_type"
    )
    state_window = Window.partitionBy("customer_state")
    ranking_cols = {
        "value_share": safe_divide(
            "total_payment_value", F.sum("total_payment_value").over(state_window)
        ),
        "preference_rank": row_number().over(
            state_window.orderBy(desc("total_payment_value"), "payment_type")
        ),
    }
    ranked = by_state_and_type.agg(
        *sum_measures("payments", "total_payment_value")
    ).withColumns(ranking_cols)
    return cast_decimals_to_double(ranked.orderBy("customer_state", "preference_rank"))


def top_states_by_value(
    spark: SparkSession, lake_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top states by payment value, weighted as in the published city summary."""
    addresses = apply_address_weights(
        aggregate_by_address(aggregate_account_spend(open_lake(spark, lake_dir)))
    )
    return states_chart(addresses.filter(non_empty("customer_state")), limit)


def top_cities_by_high_value_customers(
    spark: SparkSession, lake_dir: str, limit: int = 10
) -> DataFrame:
    """Return the cities with the most high-value customers."""
    return cities_chart(
        build_weighted_location_totals(open_lake(spark, lake_dir)), limit
    )


def regional_opportunity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the published city summary with revenue per customer, sorted by descending payment value."""
    return opportunity_table(build_weighted_location_totals(open_lake(spark, lake_dir)))


def under_optimised_regions(
    spark: SparkSession, lake_dir: str, percent: float = 80
) -> DataFrame:
    """Return cities at or above a customer count percentile whose average payment is below the overall mean."""
    raw = open_lake(spark, lake_dir)
    return under_optimised_table(
        materialize(build_weighted_location_totals(raw)),
        get_booked_payments(raw["order_payments"]),
        percent,
    )


def premium_regions(
    spark: SparkSession, lake_dir: str, prior_customers: int = 10
) -> DataFrame:
    """Rank all cities by their smoothed share of high-value customers, to prioritise premium offers.

    ``premium_score`` smooths the share by adding ``prior_customers`` customers at the national rate to each city.
    Each customer counts once regardless of spend, so one customer moves the score by less than
    ``1 / prior_customers``. ``largest_buyer_share`` shows how much ``revenue_per_customer`` depends on a single
    customer. Each payment is counted once, and unidentified customers are excluded.
    """
    customers = build_segmented_addresses(open_lake(spark, lake_dir)).filter(
        non_empty(PERSON_KEY) & non_empty("customer_state")
    )
    customer_count = count("*")
    high_value_count = count_if(is_high_value())
    total_value = F.sum("total_payment_value")
    national_share = customers.agg(
        zeroifnull(safe_divide(high_value_count, customer_count))
    ).first()[0]
    cities = customers.groupBy(*LOCATION_KEYS).agg(
        customer_count.alias("total_customers"),
        high_value_count.alias("high_value_customers"),
        mean_amount(total_value, customer_count).alias("revenue_per_customer"),
        when(
            total_value > 0, safe_divide(F.max("total_payment_value"), total_value)
        ).alias("largest_buyer_share"),
        safe_divide(
            high_value_count + prior_customers * national_share,
            customer_count + prior_customers,
        ).alias("premium_score"),
    )
    return cities.orderBy(desc("premium_score"), *LOCATION_KEYS)


def payment_preference_by_state(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rank payment types within each state by their share of its payment value."""
    return state_preference_chart(
        aggregate_account_spend(open_lake(spark, lake_dir), ["payment_type"])
    )


def lost_revenue_by_state(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count canceled or unavailable orders and sum their positive payments, per state and payment type."""
    raw = open_lake(spark, lake_dir)
    accounts = aggregate_account_spend(
        raw,
        ["payment_type", "lost"],
        orders=deduplicate_orders(raw["orders"]).withColumn("lost", is_unfulfilled()),
        per_order=aggregate_order_spend(
            get_booked_payments(raw["order_payments"]).filter("payment_value > 0"),
            ["payment_type"],
        ),
    )
    totals = (
        accounts.filter(non_empty("customer_state"))
        .groupBy("customer_state", "payment_type")
        .agg(
            *sum_measures("total_orders"),
            total("total_orders", where=col("lost")).alias("lost_orders"),
            *sum_measures("total_payment_value"),
            total("total_payment_value", where=col("lost")).alias("lost_value"),
        )
    )
    return cast_decimals_to_double(
        totals.withColumn(
            "lost_share", safe_divide("lost_value", "total_payment_value")
        )
    )
