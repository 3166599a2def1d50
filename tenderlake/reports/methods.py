"""Payment reports by payment type and number of installments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, avg, collect_list, count, desc, sort_array

from tenderlake.functions.labels import UNKNOWN, high_value_flag, paid_by_card
from tenderlake.functions.money import (
    cast_decimals_to_double,
    to_decimal_amount,
    mean_amount,
    sum_measures,
)
from tenderlake.marts.cleaning import get_booked_payments
from tenderlake.marts.payments import (
    aggregate_by_payment_method,
    payment_measures,
    payment_threshold,
)
from tenderlake.marts.rollup import aggregate_order_spend
from tenderlake.sources.lake import open_lake


def _read_payments(spark: SparkSession, lake_dir: str) -> DataFrame:
    return get_booked_payments(open_lake(spark, lake_dir)["order_payments"])


def revenue_chart(methods: DataFrame) -> DataFrame:
    """Rank the payment types in the payment method summary by total value."""
    by_type = methods.groupBy("payment_type").agg(
        F.sum(to_decimal_amount("total_payment_value")).alias("total_payment_value")
    )
    return cast_decimals_to_double(
        by_type.orderBy(desc("total_payment_value"), "payment_type")
    )


def installment_chart(methods: DataFrame) -> DataFrame:
    """Rank the installment groups in the payment method summary by the unweighted mean of their per-type averages."""
    by_group = methods.groupBy("installment_group").agg(
        avg("avg_payment_value").alias("avg_payment_value")
    )
    return by_group.orderBy(desc("avg_payment_value"), "installment_group")


def average_chart(payments: DataFrame) -> DataFrame:
    """Rank payment types by average booked payment value."""
    by_type = payments.groupBy("payment_type").agg(*payment_measures())
    return by_type.select("payment_type", "avg_payment_value").orderBy(
        desc("avg_payment_value"), "payment_type"
    )


def card_chart(payments: DataFrame) -> DataFrame:
    """Aggregate card payments by installment group. Expects booked payments with the high-value flag."""
    high_value_rate = avg("high_value_order_flag").alias("high_value_rate")
    by_group = (
        payments.filter(paid_by_card())
        .groupBy("installment_group")
        .agg(*payment_measures(), high_value_rate)
    )
    return cast_decimals_to_double(by_group.orderBy("installment_group"))


def revenue_by_payment_type(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rank payment types by total payment value."""
    return revenue_chart(
        _read_payments(spark, lake_dir).withColumnRenamed(
            "payment_value", "total_payment_value"
        )
    )


def avg_value_by_payment_type(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rank payment types by average payment value."""
    return average_chart(_read_payments(spark, lake_dir))


def avg_value_by_installment_group(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Rank installment groups by average payment value, weighting payment types equally regardless of volume."""
    return installment_chart(
        aggregate_by_payment_method(_read_payments(spark, lake_dir))
    )


def credit_card_installment_impact(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compute the count, value and high-value rate of credit-card payments per installment group."""
    raw = open_lake(spark, lake_dir)
    flag = high_value_flag(payment_threshold(raw).value)
    return card_chart(
        get_booked_payments(raw["order_payments"]).withColumn(
            "high_value_order_flag", flag
        )
    )


def split_payment_combinations(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Aggregate order counts and values by payment type combination, such as ``credit_card+voucher``."""
    payments = _read_payments(spark, lake_dir).replace("", UNKNOWN, ["payment_type"])
    combination = array_join(sort_array(collect_list("payment_type")), "+").alias(
        "combination"
    )
    measures = sum_measures("payments", "total_payment_value")
    # Aggregate by payment type first, so each order's list of types has no duplicates.
    orders = (
        aggregate_order_spend(payments, ["payment_type"])
        .groupBy("order_id")
        .agg(combination, *measures)
    )
    combinations = orders.groupBy("combination").agg(
        count("*").alias("total_orders"), *measures
    )
    return cast_decimals_to_double(
        combinations.withColumn(
            "avg_order_payment", mean_amount("total_payment_value", "total_orders")
        )
    )
