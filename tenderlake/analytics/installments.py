"""Installment usage and its effect on basket size and cash flow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    sqrt,
    struct,
    var_samp,
    when,
)

from tenderlake.functions.labels import UNKNOWN, paid_by_card, paid_in_installments
from tenderlake.functions.money import (
    cast_decimals_to_double,
    to_decimal_amount,
    mean_amount,
    safe_divide,
    sum_measures,
    integer_divide,
)
from tenderlake.functions.periods import month_label, month_number
from tenderlake.functions.values import parse_amount, non_empty, text
from tenderlake.marts.cleaning import (
    get_booked_payments,
    get_timestamped_orders,
    aggregate_item_totals,
    get_order_customers,
    min_name_per_key,
)
from tenderlake.marts.payments import with_order_totals
from tenderlake.marts.rollup import aggregate_order_spend
from tenderlake.operators.joins import skew_join
from tenderlake.operators.quantiles import percentile_band
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import RawTables, open_lake

# Installment counts above this are assumed to be data entry errors and treated as a single payment.
MAX_INSTALLMENTS = 120


def get_card_charges(raw: RawTables) -> DataFrame:
    """Return booked credit card payments with a positive value, which excludes refunds."""
    return get_booked_payments(raw["order_payments"]).filter(
        paid_by_card() & (col("payment_value") > 0)
    )


def get_card_charges_with_state(raw: RawTables) -> DataFrame:
    """Join :func:`get_card_charges` to the customer's state, dropping charges with no known state."""
    order_states = get_order_customers(raw, "customer_state").filter(
        non_empty("customer_state")
    )
    return skew_join(
        get_card_charges(raw),
        order_states,
        "order_id",
        "inner",
        hot=raw.hot_keys("order_payments", "order_id"),
    )


def _sample_stats(condition: Column) -> Column:
    """Aggregate the payment values matching ``condition`` into sample size, mean and squared standard error."""
    value = when(condition, col("payment_value"))
    size = count(value)
    # Merging partial variances can leave a small rounding error, so force zero when all values are equal.
    variance = var_samp(value) * (F.min(value) < F.max(value)).cast("int")
    mean = mean_amount(F.sum(value), size)
    return struct(
        size.alias("size"),
        mean.alias("mean"),
        safe_divide(variance, size).alias("error"),
    )


def installment_uplift_by_state(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the uplift in mean value of installment over single card payments per state, with Welch's t statistic."""
    state_stats = (
        get_card_charges_with_state(open_lake(spark, lake_dir))
        .groupBy("customer_state")
        .agg(
            _sample_stats(~paid_in_installments()).alias("single"),
            _sample_stats(paid_in_installments()).alias("spread"),
        )
    )
    single = col("single")
    installment = col("spread")
    return state_stats.select(
        "customer_state",
        single["size"].alias("single_payments"),
        installment["size"].alias("installment_payments"),
        single["mean"].alias("single_avg"),
        installment["mean"].alias("installment_avg"),
        (100 * (safe_divide(installment["mean"], single["mean"]) - 1)).alias(
            "uplift_pct"
        ),
        safe_divide(
            installment["mean"] - single["mean"],
            sqrt(single["error"] + installment["error"]),
        ).alias("t_statistic"),
    )


def installment_uptake_by_basket(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the installment rate of card orders by basket value, to show where installments are worth offering.

    Card orders with a positive total (items plus freight) are bucketed into deciles of roughly equal size, in
    ascending order of basket value. Equal values fall in the same decile.
    """
    raw = open_lake(spark, lake_dir)
    card_spend = aggregate_order_spend(
        get_booked_payments(raw["order_payments"]).filter(paid_by_card())
    )
    orders = with_order_totals(
        card_spend.join(aggregate_item_totals(raw["order_items"]), "order_id")
    )
    orders = materialize(
        orders.filter("total_order_value > 0").select(
            "total_order_value", "max_installments"
        )
    )
    basket_value = col("total_order_value")
    plan_length = when(col("max_installments") > 1, col("max_installments"))
    deciles = orders.groupBy(
        percentile_band(orders, basket_value, range(10, 100, 10)).alias("basket_decile")
    ).agg(
        F.min(basket_value).alias("min_basket"),
        F.max(basket_value).alias("max_basket"),
        count("*").alias("card_orders"),
        safe_divide(count(plan_length), count("*")).alias("installment_rate"),
        avg(plan_length).alias("avg_installments"),
    )
    return cast_decimals_to_double(deciles.orderBy("basket_decile"))


def installment_receivables_schedule(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return card receivables by purchase month and due month.

    Each payment is split into equal monthly installments in whole cents, starting the month after purchase, with the
    remainder added to the first. Payments are aggregated by month and plan length first, so individual payment rows
    are never exploded.
    """
    raw = open_lake(spark, lake_dir)
    is_valid_plan = col("payment_installments").between(1, MAX_INSTALLMENTS)
    charges = get_card_charges(raw).withColumn(
        "length", when(is_valid_plan, col("payment_installments")).otherwise(1)
    )
    monthly_cents = integer_divide(
        (col("payment_value") * 100).cast("long"), col("length")
    )
    orders = aggregate_order_spend(
        charges, ["length"], {"monthly_cents": monthly_cents.cast("decimal(18,0)")}
    )
    plans = (
        orders.join(get_timestamped_orders(raw["orders"]), "order_id")
        .groupBy(
            "order_purchase_month",
            month_number("order_purchase_date").alias("month"),
            "length",
        )
        .agg(*sum_measures("payments", "total_payment_value", "monthly_cents"))
    )
    month_offset = col("step")
    monthly_amount = to_decimal_amount(col("monthly_cents") / 100)
    remainder = col("total_payment_value") - monthly_amount * col("length")
    schedule = (
        plans.withColumn("step", explode(sequence(lit(1), "length")))
        .groupBy(
            "order_purchase_month",
            month_label(col("month") + month_offset).alias("due_month"),
        )
        .agg(
            F.sum("payments").alias("installments_due"),
            F.sum(
                when(month_offset == 1, monthly_amount + remainder).otherwise(
                    monthly_amount
                )
            ).alias("amount_due"),
        )
    )
    return cast_decimals_to_double(schedule)


def get_product_categories(raw: RawTables) -> DataFrame:
    """Return the ``category`` of each categorized product, using the English name and falling back to the local one."""
    local_col = "product_category_name"
    english_col = "product_category_name_english"
    products = min_name_per_key(raw["products"], "product_id", local_col)
    translations = min_name_per_key(raw["category_translation"], local_col, english_col)
    translated = skew_join(
        products, translations, local_col, hot=raw.hot_keys("products", local_col)
    )
    return translated.select(
        "product_id", coalesce(english_col, local_col).alias("category")
    )


def category_installment_mix(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return orders and value per category and installment group, allocating payments pro rata by item price."""
    raw = open_lake(spark, lake_dir)
    items = raw["order_items"].select(
        text("order_id"), text("product_id"), parse_amount("price")
    )
    category = coalesce("category", lit(UNKNOWN)).alias("category")
    hot_product_keys = raw.hot_keys("order_items", "product_id")
    priced_items = skew_join(
        items.filter("price > 0"),
        get_product_categories(raw),
        "product_id",
        hot=hot_product_keys,
    )
    shares = (
        priced_items.groupBy("order_id", category)
        .agg(*sum_measures("price"))
        .withColumn(
            "share",
            safe_divide("price", F.sum("price").over(Window.partitionBy("order_id"))),
        )
    )
    order_spend = aggregate_order_spend(
        get_booked_payments(raw["order_payments"]), ["installment_group"]
    )
    allocated_value = col("total_payment_value") * coalesce("share", lit(1.0))
    return (
        order_spend.join(shares, "order_id", "left")
        .groupBy(category, "installment_group")
        .agg(
            *sum_measures("total_orders"),
            F.sum(allocated_value).alias("allocated_value"),
        )
    )
