"""The payment-level mart and the payment method summary."""

from __future__ import annotations

import logging
from dataclasses import replace
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    row_number,
    struct,
    when,
)

from tenderlake.functions.labels import (
    HIGH_VALUE_PERCENTILE,
    UNKNOWN,
    UNKNOWN_DATE,
    high_value_flag,
)
from tenderlake.functions.money import cast_decimals_to_double, mean_amount
from tenderlake.marts.cleaning import (
    get_booked_payments,
    aggregate_item_totals,
    get_order_details,
)
from tenderlake.marts.customers import ADDRESS_KEYS
from tenderlake.marts.schemas import ORDER_PAYMENTS, PAYMENT_METHODS
from tenderlake.operators.joins import skew_join
from tenderlake.operators.quantiles import Percentile, percentile
from tenderlake.operators.skew import HotKeys, find_hot_keys
from tenderlake.session import run_concurrently
from tenderlake.sinks.folders import write_output
from tenderlake.sources.lake import RawTables, open_lake

log = logging.getLogger(__name__)

PAYMENT_METHOD_KEYS = ("payment_type", "installment_group")


def payment_measures() -> list[Column]:
    """Return aggregate expressions for payment count, total value and average value."""
    return [
        count("*").alias("payments"),
        F.sum("payment_value").alias("total_payment_value"),
        mean_amount(F.sum("payment_value"), count("*")).alias("avg_payment_value"),
    ]


def payment_threshold(raw: RawTables, method: str = "exact") -> Percentile:
    """Compute the high-value payment threshold. Joins are skipped because they neither add nor drop payments."""
    threshold = percentile(
        get_booked_payments(raw["order_payments"]),
        "payment_value",
        HIGH_VALUE_PERCENTILE,
        method,
    )
    log.info(
        "High-value payment threshold (%s, %d payments): %s",
        method,
        threshold.count,
        threshold.value,
    )
    return threshold


def with_order_totals(df: DataFrame) -> DataFrame:
    """Default the item and freight totals to 0 for orders without items, and add their sum."""
    item_total = coalesce("total_item_value", lit(0))
    freight_total = coalesce("total_freight_value", lit(0))
    totals = {
        "total_item_value": item_total,
        "total_freight_value": freight_total,
        "total_order_value": item_total + freight_total,
    }
    return df.withColumns(totals)


def _with_first_payment_flags(payments: DataFrame, hot_orders: HotKeys) -> DataFrame:
    """Flag one payment per order as ``first_of_order``, and one per order and method as ``first_of_method``.

    Hot orders are salted and flagged per salt bucket first, so only the flagged candidates go to a single task.
    """
    payment_method = struct(*PAYMENT_METHOD_KEYS)
    is_candidate = col("first_of_method")
    sort_columns = [
        *PAYMENT_METHOD_KEYS,
        *(
            column
            for column in payments.columns
            if column not in ("order_id", *PAYMENT_METHOD_KEYS)
        ),
    ]

    def add_flags(df: DataFrame, *salt_columns: Column) -> DataFrame:
        window = Window.partitionBy("order_id", *salt_columns).orderBy(*sort_columns)
        is_first_of_method = ~payment_method.eqNullSafe(
            lag(payment_method).over(window)
        )
        is_first_of_order = row_number().over(window) == 1
        return df.withColumns(
            {
                "first_of_method": is_candidate & is_first_of_method,
                "first_of_order": is_candidate & is_first_of_order,
            }
        )

    candidates = payments.withColumn("first_of_method", lit(True))
    if not hot_orders.values:
        return add_flags(candidates)
    flagged_by_salt = add_flags(
        candidates.withColumn("piece", hot_orders.salt("order_id")), col("piece")
    )
    return add_flags(flagged_by_salt, when(~is_candidate, col("piece"))).drop("piece")


def build_payment_details(
    raw: RawTables, known_hot_orders: HotKeys | None = None
) -> DataFrame:
    """Join every booked payment to its order, customer and order-level totals.

    Counting ``first_of_order`` or ``first_of_method`` gives distinct order counts. Spark prunes these flags if unused.
    Pass ``known_hot_orders`` if the hot order IDs of the payments have already been detected.
    """
    payments = get_booked_payments(raw["order_payments"])
    jobs = [
        lambda: get_order_details(raw, *ADDRESS_KEYS),
        lambda: known_hot_orders or raw.hot_keys("order_payments", "order_id"),
    ]
    orders, hot_orders = run_concurrently(payments.sparkSession, jobs)
    hot_orders = replace(hot_orders, values=hot_orders.values - {""})
    flagged_payments = _with_first_payment_flags(payments, hot_orders)
    return with_order_totals(
        skew_join(
            flagged_payments,
            [orders, aggregate_item_totals(raw["order_items"])],
            "order_id",
            hot=hot_orders,
        )
    )


def build_order_payment_rows(
    payment_details: DataFrame, threshold: Decimal
) -> DataFrame:
    """Build the payment mart rows from the output of :func:`build_payment_details`.

    ``price`` and ``freight_value`` are order-level totals repeated on each payment, so summing them overcounts.
    The high-value flag applies to the individual payment, not the order.
    """
    output_columns = {
        "order_purchase_date": coalesce("order_purchase_date", lit(UNKNOWN_DATE)),
        "order_purchase_month": coalesce("order_purchase_month", lit(UNKNOWN)),
        "price": col("total_item_value"),
        "freight_value": col("total_freight_value"),
        "high_value_order_flag": high_value_flag(threshold),
    }
    return payment_details.withColumns(output_columns)


def build_details_and_threshold(
    raw: RawTables, method: str = "exact"
) -> tuple[DataFrame, Percentile]:
    """Return the payment details and high-value threshold used to build the payment mart.

    Hot account detection runs concurrently with the threshold computation. Hot order detection runs afterwards
    because it reuses the threshold's payment count.
    """
    jobs = [
        lambda: raw.hot_keys("orders", "customer_id"),
        lambda: payment_threshold(raw, method),
    ]
    _, threshold = run_concurrently(raw["order_payments"].sparkSession, jobs)
    hot_orders = find_hot_keys(
        get_booked_payments(raw["order_payments"]), "order_id", threshold.count
    )
    return build_payment_details(raw, hot_orders), threshold


def aggregate_by_payment_method(
    payments: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Compute booked payment count, total and average by type and installment group, plus ``extra_aggregates``."""
    return payments.groupBy(*PAYMENT_METHOD_KEYS).agg(
        *payment_measures(), *extra_aggregates
    )


def build_payment_method_rows(payments: DataFrame, threshold: Decimal) -> DataFrame:
    """Build the method summary. An order counts once per method it used; the high-value count is of payments."""
    order_count = (
        count_if("first_of_method")
        if "first_of_method" in payments.columns
        else count_distinct("order_id")
    )
    return aggregate_by_payment_method(
        payments,
        order_count.alias("total_orders"),
        F.sum(high_value_flag(threshold)).alias("high_value_order_count"),
    )


def payment_base(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return every payment with a non-empty ``order_id``, joined to its order, customer and order totals."""
    payment_details = build_payment_details(open_lake(spark, lake_dir))
    return cast_decimals_to_double(
        payment_details.select(
            *(
                column
                for column in ORDER_PAYMENTS.columns
                if column in payment_details.columns
            )
        )
    )


def order_payments_mart(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str | None = None,
    method: str = "exact",
) -> DataFrame:
    """Build and write the payment mart: every payment with its order and customer details and high-value flag."""
    payment_details, threshold = build_details_and_threshold(
        open_lake(spark, lake_dir), method
    )
    payments = build_order_payment_rows(payment_details, threshold.value)
    return write_output(
        ORDER_PAYMENTS.conform(payments), ORDER_PAYMENTS.name, output_dir
    )


def order_payments_mart_approx(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the payment mart flagged against an approximate threshold, and log that threshold."""
    payment_details, threshold = build_details_and_threshold(
        open_lake(spark, lake_dir), "approx"
    )
    return ORDER_PAYMENTS.conform(
        build_order_payment_rows(payment_details, threshold.value)
    )


def payment_method_summary(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str | None = None,
    method: str = "exact",
) -> DataFrame:
    """Build and write the summary of orders, payment value and high-value payments per payment method."""
    raw = open_lake(spark, lake_dir)
    method_summary = build_payment_method_rows(
        get_booked_payments(raw["order_payments"]), payment_threshold(raw, method).value
    )
    return write_output(
        PAYMENT_METHODS.conform(method_summary), PAYMENT_METHODS.name, output_dir
    )
