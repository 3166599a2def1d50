"""Type casting and deduplication for the four raw tables that feed the marts.

Null strings become ``''`` and unparseable numbers become 0. IDs and names are otherwise left exactly as exported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull, isnull

from tenderlake.functions.labels import installment_group
from tenderlake.functions.money import cast_decimals_to_double
from tenderlake.functions.periods import month_of, utc_date
from tenderlake.functions.values import (
    parse_amount,
    parse_integer,
    non_empty,
    read_time,
    text,
)
from tenderlake.operators.selection import deduplicate_by_key
from tenderlake.sources.lake import RawTables, open_lake
from tenderlake.sources.manifest import MART_INPUT_COLUMNS


def typed_customers(raw_customers: DataFrame, *extra_columns: str) -> DataFrame:
    """Clean every raw customer row, passing ``extra_columns`` through unchanged."""
    return raw_customers.select(
        *map(text, MART_INPUT_COLUMNS["customers"]), *extra_columns
    )


def deduplicate_customers(raw_customers: DataFrame) -> DataFrame:
    """Return one row per account, keeping the smallest by person, city and state."""
    return deduplicate_by_key(typed_customers(raw_customers), "customer_id")


def typed_orders(raw_orders: DataFrame, *extra_columns: str) -> DataFrame:
    """Clean every raw order row, passing ``extra_columns`` through unchanged. Unparseable timestamps become null."""
    purchase_timestamp = read_time("order_purchase_timestamp").alias(
        "order_purchase_timestamp"
    )
    return raw_orders.select(
        text("order_id"),
        text("customer_id"),
        text("order_status"),
        purchase_timestamp,
        *extra_columns,
    )


def order_precedence() -> list[Column | str]:
    """Return the ascending sort keys for deduplicating orders: account, status and timestamp (nulls last)."""
    is_timestamp_null = isnull("order_purchase_timestamp").alias("untimed")
    return [
        "customer_id",
        "order_status",
        is_timestamp_null,
        "order_purchase_timestamp",
    ]


def _deduplicate_order_exports(orders: DataFrame, *extra_columns: str) -> DataFrame:
    return deduplicate_by_key(
        orders.select("order_id", *order_precedence(), *extra_columns), "order_id"
    ).drop("untimed")


def _with_dates(orders: DataFrame) -> DataFrame:
    dated_orders = orders.withColumn(
        "order_purchase_date", utc_date("order_purchase_timestamp")
    )
    return dated_orders.withColumn(
        "order_purchase_month", month_of("order_purchase_date")
    )


def _with_customers(orders: DataFrame, raw: RawTables) -> DataFrame:
    """Left join order rows to their account's person and address.

    Customers are joined before orders are deduplicated. Deduplication then leaves the orders partitioned by
    ``order_id``, which avoids a shuffle in the next join. The few hot accounts use a broadcast join, since
    salting them would shuffle all customers a second time.
    """
    is_hot = raw.hot_keys("orders", "customer_id").is_hot("customer_id")
    non_hot_customers, hot_customers = (
        deduplicate_customers(raw["customers"].filter(condition))
        for condition in (~is_hot, is_hot)
    )
    joined = orders.filter(~is_hot).join(non_hot_customers, "customer_id", "left")
    return joined.union(
        orders.filter(is_hot).join(broadcast(hot_customers), "customer_id", "left")
    )


def deduplicate_orders(raw_orders: DataFrame) -> DataFrame:
    """Return one row per order, keeping the entire first row by :func:`order_precedence`."""
    return _deduplicate_order_exports(typed_orders(raw_orders))


def get_order_accounts(raw_orders: DataFrame) -> DataFrame:
    """Return the account that :func:`deduplicate_orders` keeps per order, without reading statuses or timestamps."""
    return raw_orders.groupBy(text("order_id")).agg(
        F.min(text("customer_id")).alias("customer_id")
    )


def get_order_customers(raw: RawTables, *customer_columns: str) -> DataFrame:
    """Return :func:`get_order_accounts` plus ``customer_columns``, which are null for unknown accounts."""
    orders = _with_customers(
        raw["orders"].select(text("order_id"), text("customer_id")), raw
    )
    return deduplicate_by_key(
        orders.select("order_id", "customer_id", *customer_columns), "order_id"
    )


def get_orders_with_dates(raw_orders: DataFrame) -> DataFrame:
    """Return deduplicated orders with the UTC purchase date and month, which are null without a valid timestamp."""
    return _with_dates(deduplicate_orders(raw_orders))


def get_order_details(raw: RawTables, *customer_columns: str) -> DataFrame:
    """Return :func:`get_orders_with_dates` plus ``customer_columns``, which are null for unknown accounts."""
    return _with_dates(
        _deduplicate_order_exports(
            _with_customers(typed_orders(raw["orders"]), raw), *customer_columns
        )
    )


def has_purchase_time() -> Column:
    """Return whether an order has a valid purchase timestamp."""
    return isnotnull("order_purchase_timestamp")


def get_timestamped_orders(raw_orders: DataFrame) -> DataFrame:
    """Filter :func:`get_orders_with_dates` to orders with a purchase timestamp."""
    return get_orders_with_dates(raw_orders).filter(has_purchase_time())


def typed_payments(raw_payments: DataFrame, *extra_columns: str) -> DataFrame:
    """Clean every raw payment row, passing ``extra_columns`` through. Duplicates are kept, as they may be genuine."""
    return raw_payments.select(
        text("order_id"),
        parse_integer("payment_sequential"),
        text("payment_type"),
        parse_integer("payment_installments"),
        parse_amount("payment_value"),
        *extra_columns,
    )


def get_booked_payments(raw_payments: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the payments used by the marts (those with a non-empty ``order_id``), with their installment group."""
    payments = typed_payments(
        raw_payments.filter(non_empty("order_id")), *extra_columns
    )
    return payments.withColumn("installment_group", installment_group())


def aggregate_item_totals(raw_items: DataFrame) -> DataFrame:
    """Sum price and freight per raw ``order_id``, treating null and ``''`` as separate groups."""
    return raw_items.groupBy(col("order_id").cast("string").alias("order_id")).agg(
        F.sum(parse_amount("price")).alias("total_item_value"),
        F.sum(parse_amount("freight_value")).alias("total_freight_value"),
    )


def min_name_per_key(df: DataFrame, key_column: str, name_column: str) -> DataFrame:
    """Return the smallest non-empty name for each non-empty key, omitting keys that have none."""
    return (
        df.filter(non_empty(key_column) & non_empty(name_column))
        .groupBy(text(key_column))
        .agg(F.min(text(name_column)).alias(name_column))
    )


def clean_customers(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return cleaned customers with one row per account and no nulls."""
    return deduplicate_customers(open_lake(spark, lake_dir)["customers"])


def clean_orders(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return cleaned orders with one row per order and a parsed purchase timestamp."""
    return deduplicate_orders(open_lake(spark, lake_dir)["orders"])


def clean_payments(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return typed payments with defaults for missing and malformed values."""
    return cast_decimals_to_double(
        typed_payments(open_lake(spark, lake_dir)["order_payments"])
    )


def order_item_totals(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the total item and freight value of each order."""
    return cast_decimals_to_double(
        aggregate_item_totals(open_lake(spark, lake_dir)["order_items"])
    )
