"""Executive KPIs and monthly trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
    zeroifnull,
)

from tenderlake.functions.labels import UNKNOWN, is_high_value, paid_by_card
from tenderlake.functions.money import (
    cast_decimals_to_double,
    mean_amount,
    safe_divide,
    sum_measures,
    total,
)
from tenderlake.marts.cleaning import (
    get_booked_payments,
    get_timestamped_orders,
    get_orders_with_dates,
)
from tenderlake.marts.customers import build_segmented_addresses
from tenderlake.marts.rollup import PERSON_KEY, aggregate_order_spend
from tenderlake.operators.joins import combine_single_rows
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import RawTables, open_lake

_MONTH = "order_purchase_month"


def kpi_figures(payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute a single row of KPIs from booked payments and the customer mart."""
    total_value = total("payment_value")
    payment_kpis = payments.agg(
        total_value.alias("total_payment_value"),
        mean_amount(total_value, count("*")).alias("avg_payment_value"),
        safe_divide(
            100 * total("payment_value", where=paid_by_card()), total_value
        ).alias("credit_card_share_pct"),
    )
    customer_kpis = customers.filter(is_high_value()).agg(
        count("*").alias("high_value_rows"),
        count_distinct(PERSON_KEY).alias("high_value_customers"),
    )
    kpis = cast_decimals_to_double(combine_single_rows(payment_kpis, customer_kpis))
    return kpis.select(
        "total_payment_value",
        "avg_payment_value",
        *customer_kpis.columns,
        "credit_card_share_pct",
    )


def _aggregate_monthly_totals(orders: DataFrame) -> DataFrame:
    return (
        orders.fillna(UNKNOWN, [_MONTH])
        .groupBy(_MONTH)
        .agg(*sum_measures("total_payment_value", "total_orders"))
    )


def trend_chart(orders: DataFrame) -> DataFrame:
    """Aggregate per-order spend into payment value and order count by purchase month."""
    return cast_decimals_to_double(_aggregate_monthly_totals(orders).orderBy(_MONTH))


def growth_chart(orders: DataFrame) -> DataFrame:
    """Compute month-over-month changes from per-order spend, excluding orders with an unknown purchase month."""
    monthly_totals = _aggregate_monthly_totals(orders).filter(col(_MONTH) != UNKNOWN)
    monthly_totals = monthly_totals.withColumn(
        "avg_order_payment", mean_amount("total_payment_value", "total_orders")
    )

    def compute_change(measure: str) -> Column:
        # The unpartitioned window holds only one row per calendar month.
        return col(measure) - lag(measure).over(Window.orderBy(_MONTH))

    changes = {
        "value_change": compute_change("total_payment_value"),
        "orders_change": compute_change("total_orders"),
        "avg_change": compute_change("avg_order_payment"),
    }
    return cast_decimals_to_double(monthly_totals.withColumns(changes).orderBy(_MONTH))


def _join_order_dates(raw: RawTables) -> DataFrame:
    order_spend = aggregate_order_spend(get_booked_payments(raw["order_payments"]))
    return order_spend.join(get_orders_with_dates(raw["orders"]), "order_id", "left")


def executive_kpis(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return one row: total and average payment, high-value row and customer counts, and credit-card revenue share."""
    raw = open_lake(spark, lake_dir)
    return kpi_figures(
        get_booked_payments(raw["order_payments"]), build_segmented_addresses(raw)
    )


def monthly_payment_trend(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return monthly payment value and order count. Payments without a purchase date sort last, under ``unknown``."""
    return trend_chart(_join_order_dates(open_lake(spark, lake_dir)))


def monthly_growth_drivers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return month-over-month changes in value, order count and average order value to show what drives growth."""
    return growth_chart(_join_order_dates(open_lake(spark, lake_dir)))


def payment_mix_shift(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Decompose the month-over-month change in average payment into mix and size effects per payment type.

    ``mix_effect`` is a type's change in share times its previous average, and ``size_effect`` is its change in
    average times its current share. Summed over a month's types, they equal the change in the overall average.
    A type that is new, or no longer used, has only a mix effect.
    """
    raw = open_lake(spark, lake_dir)
    order_spend = aggregate_order_spend(
        get_booked_payments(raw["order_payments"]), ["payment_type"]
    )
    orders = order_spend.join(get_timestamped_orders(raw["orders"]), "order_id")
    type_totals = materialize(
        orders.groupBy(_MONTH, "payment_type").agg(
            *sum_measures("payments", "total_payment_value")
        )
    )
    # The unpartitioned window and the broadcast table hold only one row per calendar month.
    month_window = Window.orderBy(_MONTH)
    monthly_totals = type_totals.groupBy(_MONTH).agg(
        F.sum("payments").alias("all_payments")
    )
    monthly_totals = monthly_totals.withColumns(
        {
            "next": lead(_MONTH).over(month_window),
            "step": row_number().over(month_window),
        }
    )
    metrics = struct(
        safe_divide("payments", "all_payments").alias("share"),
        mean_amount("total_payment_value", "payments").alias("mean"),
    )
    joined_totals = type_totals.join(broadcast(monthly_totals), _MONTH)
    current = joined_totals.filter("step > 1").select(
        _MONTH, "payment_type", metrics.alias("now")
    )
    previous = joined_totals.filter(isnotnull("next")).select(
        col("next").alias(_MONTH), "payment_type", metrics.alias("then")
    )

    current_share = zeroifnull("now.share")
    previous_mean = coalesce("then.mean", "now.mean")
    effects = current.join(previous, [_MONTH, "payment_type"], "full").select(
        _MONTH,
        "payment_type",
        current_share.alias("payment_share"),
        col("now.mean").alias("avg_payment_value"),
        ((current_share - zeroifnull("then.share")) * previous_mean).alias(
            "mix_effect"
        ),
        zeroifnull(current_share * (col("now.mean") - previous_mean)).alias(
            "size_effect"
        ),
    )
    return effects.orderBy(_MONTH, "payment_type")
