"""Approximate regional metrics computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from tenderlake.functions.money import sum_measures
from tenderlake.functions.values import non_empty
from tenderlake.marts.cleaning import (
    get_booked_payments,
    has_purchase_time,
    get_order_customers,
    get_order_details,
)
from tenderlake.marts.rollup import PERSON_KEY
from tenderlake.operators.joins import skew_join
from tenderlake.sinks.folders import write_output
from tenderlake.sources.lake import open_lake

# 2^14 registers: at most 16 KB per sketch and a standard error of about 0.8%.
_LOG_REGISTERS = 14
# The relative rank error is at most 1/2,000.
_QUANTILE_ACCURACY = 2_000
_PERCENTS = (50, 80, 95, 99)
_GRAINS = ("state_month", "state", "month", "total")
_STATE_MONTH = ("customer_state", "order_purchase_month")


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches to estimate distinct counts per state and month, per state, per month and overall."""
    merged = sketches.cube(*_STATE_MONTH).agg(
        get(lit(list(_GRAINS)), grouping_id().cast("int")).alias("grain"),
        *sum_measures("payments"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("total_customers"),
        hll_sketch_estimate(hll_union_agg("orders")).alias("total_orders"),
    )
    return merged.select(
        "grain", *_STATE_MONTH, "payments", "total_customers", "total_orders"
    ).fillna("all")


def distinct_customers_approx(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write HyperLogLog sketches of customers and orders per state and month, and roll them up."""
    raw = open_lake(spark, lake_dir)
    has_required_fields = (
        has_purchase_time() & non_empty(PERSON_KEY) & non_empty("customer_state")
    )
    orders = get_order_details(raw, PERSON_KEY, "customer_state").filter(
        has_required_fields
    )
    sketches = (
        skew_join(
            get_booked_payments(raw["order_payments"]), orders, "order_id", "inner"
        )
        .groupBy(*_STATE_MONTH)
        .agg(
            count("*").alias("payments"),
            hll_sketch_agg(PERSON_KEY, _LOG_REGISTERS).alias("customers"),
            hll_sketch_agg("order_id", _LOG_REGISTERS).alias("orders"),
        )
    )
    return roll_up_sketches(write_output(sketches, "state_month_sketches", output_dir))


def payment_quantiles_approx(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate payment value percentiles per state and payment type, for setting regional offer limits."""
    raw = open_lake(spark, lake_dir)
    orders = get_order_customers(raw, "customer_state").filter(
        non_empty("customer_state")
    )
    payments = skew_join(
        get_booked_payments(raw["order_payments"]), orders, "order_id", "inner"
    )
    probabilities = [percent / 100 for percent in _PERCENTS]
    quantiles = payments.groupBy("customer_state", "payment_type").agg(
        count("*").alias("payments"),
        percentile_approx(
            col("payment_value").cast("double"), probabilities, _QUANTILE_ACCURACY
        ).alias("spread"),
    )
    percentile_cols = {
        f"p{percent}": col("spread")[index] for index, percent in enumerate(_PERCENTS)
    }
    return quantiles.withColumns(percentile_cols).drop("spread")
