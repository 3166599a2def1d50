"""Reconcile orders with payments, marts with each other, and monthly totals with their adjustments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    isnull,
    last_day,
    lit,
    when,
)

from tenderlake.errors import ReconciliationError
from tenderlake.functions.labels import UNKNOWN, is_unfulfilled
from tenderlake.functions.money import (
    cast_decimals_to_double,
    safe_divide,
    sum_measures,
    total,
)
from tenderlake.functions.values import text
from tenderlake.marts.cleaning import (
    get_booked_payments,
    get_timestamped_orders,
    aggregate_item_totals,
    get_order_customers,
    get_orders_with_dates,
    typed_payments,
)
from tenderlake.marts.customers import build_customer_rows, build_segmented_addresses
from tenderlake.marts.payments import aggregate_by_payment_method
from tenderlake.marts.places import (
    aggregate_by_location,
    apply_address_weights,
    with_weight,
)
from tenderlake.marts.rollup import PERSON_KEY, aggregate_order_spend
from tenderlake.operators.joins import skew_join, combine_single_rows
from tenderlake.session import create_small_df
from tenderlake.sources.lake import RawTables, open_lake

TOTAL_COLUMNS = (
    "raw_value",
    "no_order_id_value",
    "order_mart_value",
    "method_summary_value",
    "no_person_value",
    "customer_mart_value",
    "no_state_value",
    "overcount_value",
    "geo_summary_value",
)


def order_payment_reconciliation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Compare each order's total with the amount paid. A duplicate payment shows as ``overpaid``."""
    raw = open_lake(spark, lake_dir)
    item_totals = aggregate_item_totals(raw["order_items"]).filter("order_id != ''")
    orders = aggregate_order_spend(get_booked_payments(raw["order_payments"])).join(
        item_totals, "order_id", "full"
    )
    paid_value = coalesce("total_payment_value", lit(0))
    order_value = coalesce(col("total_item_value") + col("total_freight_value"), lit(0))
    status = (
        when(isnull("payments"), "no_payment")
        .when(isnull("total_item_value"), "no_items")
        .when(paid_value == order_value, "matched")
        .when(paid_value > order_value, "overpaid")
        .otherwise("underpaid")
    )
    reconciliation = orders.select(
        "order_id",
        coalesce("payments", lit(0)).alias("payments"),
        paid_value.alias("paid_value"),
        order_value.alias("total_order_value"),
        (paid_value - order_value).alias("difference"),
        status.alias("status"),
    )
    return cast_decimals_to_double(reconciliation)


def compute_mart_totals(raw: RawTables) -> DataFrame:
    """Return one row with exact totals for the raw payments, each mart and the reconciling items.

    Each total is computed with the logic that builds its mart, so comparing them validates the marts themselves.
    """
    value_col = "payment_value"
    total_col = "total_payment_value"
    booked_payments = get_booked_payments(raw["order_payments"])
    addresses = build_segmented_addresses(raw)
    overcount = total(
        col(total_col) * (col("weight") - 1), where=col("customer_state") != ""
    )
    return combine_single_rows(
        typed_payments(raw["order_payments"]).agg(
            total(value_col).alias("raw_value"),
            total(value_col, where=col("order_id") == "").alias("no_order_id_value"),
        ),
        skew_join(
            booked_payments,
            get_order_customers(raw, PERSON_KEY, "customer_state"),
            "order_id",
        ).agg(
            total(value_col).alias("order_mart_value"),
            total(value_col, where=text(PERSON_KEY) == "").alias("no_person_value"),
            total(value_col, where=text("customer_state") == "").alias(
                "no_state_value"
            ),
        ),
        aggregate_by_payment_method(booked_payments).agg(
            total(total_col).alias("method_summary_value")
        ),
        build_customer_rows(addresses).agg(
            total(total_col).alias("customer_mart_value")
        ),
        with_weight(addresses).agg(overcount.alias("overcount_value")),
        aggregate_by_location(apply_address_weights(addresses)).agg(
            total(total_col).alias("geo_summary_value")
        ),
    ).select(*TOTAL_COLUMNS)


def check_totals(totals: Row) -> None:
    """Raise an error listing each mismatched mart if the totals from :func:`compute_mart_totals` do not reconcile."""
    expected = {
        "order_mart_value": totals.raw_value - totals.no_order_id_value,
        "method_summary_value": totals.order_mart_value,
        "customer_mart_value": totals.order_mart_value - totals.no_person_value,
        "geo_summary_value": totals.order_mart_value
        - totals.no_state_value
        + totals.overcount_value,
    }
    mismatches = [
        f"{name} is {totals[name]}, expected {value}"
        for name, value in expected.items()
        if totals[name] != value
    ]
    if mismatches:
        raise ReconciliationError("; ".join(mismatches))


def mart_totals_reconciliation(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Reconcile the raw payments and the four marts to the cent, raising on any unexplained difference."""
    totals = compute_mart_totals(open_lake(spark, lake_dir)).first()
    check_totals(totals)
    return create_small_df(
        spark,
        [[float(value) for value in totals]],
        ", ".join(f"{name} double" for name in TOTAL_COLUMNS),
    )


def month_close_restatement(
    spark: SparkSession, lake_dir: str, close_day: int = 3
) -> DataFrame:
    """Compute each month's restatement due to payments loaded after ``close_day`` of the following month."""
    raw = open_lake(spark, lake_dir)
    booked_payments = get_booked_payments(raw["order_payments"], "load_date")
    payments = skew_join(
        booked_payments, get_timestamped_orders(raw["orders"]), "order_id", "inner"
    )
    is_late = col("load_date") > date_add(last_day("order_purchase_date"), close_day)
    monthly_totals = payments.groupBy("order_purchase_month").agg(
        total("payment_value", where=~is_late).alias("value_at_close"),
        count_if(is_late).alias("late_payments"),
        total("payment_value", where=is_late).alias("late_value"),
        total("payment_value").alias("final_value"),
    )
    return cast_decimals_to_double(
        monthly_totals.withColumn(
            "restated_pct", safe_divide(100 * col("late_value"), "value_at_close")
        )
    )


def net_revenue_bridge(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Reconcile each month's dashboard value to net revenue.

    The marts count every exported payment, and ``booked_value`` is their total. Subtracting ``repeated_value``
    (exact duplicate payment rows) and ``lost_value`` (canceled and unavailable orders) gives ``net_value``,
    which also equals ``charged_value`` minus ``refunded_value``.
    """
    raw = open_lake(spark, lake_dir)
    payments = get_booked_payments(raw["order_payments"])
    value = col("payment_value")
    order_totals = (
        payments.groupBy(*payments.columns)
        .count()
        .groupBy("order_id")
        .agg(
            total(value * col("count")).alias("booked_value"),
            total(value * (col("count") - 1)).alias("repeated_value"),
            total(value, where=value > 0).alias("charged"),
            total(-value, where=value < 0).alias("refunded"),
        )
    )
    orders = order_totals.join(get_orders_with_dates(raw["orders"]), "order_id", "left")
    is_earned = ~is_unfulfilled()
    net_value = col("charged") - col("refunded")
    monthly_totals = (
        orders.fillna({"order_purchase_month": UNKNOWN, "order_status": ""})
        .groupBy("order_purchase_month")
        .agg(
            *sum_measures("booked_value", "repeated_value"),
            total(net_value, where=~is_earned).alias("lost_value"),
            total("charged", where=is_earned).alias("charged_value"),
            total("refunded", where=is_earned).alias("refunded_value"),
            total(net_value, where=is_earned).alias("net_value"),
        )
    )
    return cast_decimals_to_double(monthly_totals.orderBy("order_purchase_month"))
