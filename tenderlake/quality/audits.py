"""Audits of the four raw tables that feed the marts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from tenderlake.functions.money import sum_measures, total
from tenderlake.functions.values import (
    non_empty,
    read_amount,
    read_int,
    read_time,
    text,
)
from tenderlake.marts.cleaning import typed_customers, typed_orders, typed_payments
from tenderlake.operators.joins import skew_join, union_all
from tenderlake.sinks.folders import write_output
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import RawTables, open_lake

TYPED_COLUMNS = {
    "orders": {"order_purchase_timestamp": read_time},
    "order_payments": {
        "payment_sequential": read_int,
        "payment_installments": read_int,
        "payment_value": read_amount,
    },
    "order_items": {"price": read_amount, "freight_value": read_amount},
}

KEY_CHECKS = (
    "customers_without_id",
    "orders_without_id",
    "payments_without_id",
    "customer_ids_conflicting",
    "order_ids_conflicting",
    "orders_without_customer",
    "orders_without_payment",
    "payments_without_order",
    "items_without_order",
    "payments_repeated",
)


def _find_invalid_values(raw: RawTables, table: str) -> DataFrame:
    """Return one row per ``null``, ``unreadable`` or ``negative`` value in a table, including its raw row."""
    all_valid, checks = lit(True), []
    for column, parser in TYPED_COLUMNS[table].items():
        value = parser(column)
        is_valid = (
            value.isNotNull()
            if parser is read_time
            else coalesce(value >= 0, lit(False))
        )
        kind = (
            when(isnull(column), "null")
            .when(value.isNull(), "unreadable")
            .when(~is_valid, "negative")
        )
        checks.append(
            struct(
                lit(column).alias("column_name"),
                kind.alias("kind"),
                text(column).alias("value"),
            )
        )
        all_valid &= is_valid
    context_cols = [
        lit(f"raw_{table}").alias("table_name"),
        to_json(struct("*")).alias("raw_row"),
    ]
    return (
        raw[table]
        .filter(~all_valid)
        .select(*context_cols, inline(array(*checks)))
        .filter(isnotnull("kind"))
    )


def raw_value_audit(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count null, unparseable and negative values in each typed column that the marts use.

    Cleaning silently replaces unparseable values with defaults, so each one is also written, with its raw row,
    to the ``unreadable_values`` directory.
    """
    raw = open_lake(spark, lake_dir)
    invalid_values = materialize(
        union_all(_find_invalid_values(raw, table) for table in TYPED_COLUMNS)
    )
    write_output(
        invalid_values.filter("kind = 'unreadable'").drop("kind"),
        "unreadable_values",
        output_dir,
    )
    row_counts = (
        raw[table]
        .agg(lit(f"raw_{table}").alias("table_name"), F.count("*").alias("row_count"))
        .withColumn("column_name", explode(lit(list(parsers))))
        for table, parsers in TYPED_COLUMNS.items()
    )
    count_exprs = (
        count_if(col("kind") == kind).alias(f"{kind}_count")
        for kind in ("null", "unreadable", "negative")
    )
    return (
        union_all([invalid_values, *row_counts])
        .groupBy("table_name", "column_name")
        .agg(*sum_measures("row_count"), *count_exprs)
    )


def _summarise_exports_by_key(
    typed_df: DataFrame, key: str, *extra_aggs: Column
) -> DataFrame:
    """Count exported rows per key and flag keys whose cleaned rows conflict."""
    payload = struct(*(column for column in typed_df.columns if column != key))
    conflicting = (F.min(payload) < F.max(payload)).alias("conflicting")
    return typed_df.groupBy(key).agg(
        F.count("*").alias("exports"), conflicting, *extra_aggs
    )


def _build_order_facts(raw: RawTables, accounts: DataFrame) -> DataFrame:
    """Build one row per order ID found in any table. Counts are null for tables that do not contain the ID."""
    order_exports = _summarise_exports_by_key(
        typed_orders(raw["orders"]),
        "order_id",
        F.min("customer_id").alias("customer_id"),
    )
    known_accounts = accounts.select("customer_id", lit(True).alias("known_account"))
    orders = skew_join(
        order_exports,
        known_accounts,
        "customer_id",
        hot=raw.hot_keys("orders", "customer_id"),
    ).drop("customer_id")
    payment_counts = (
        typed_payments(raw["order_payments"])
        .groupBy("order_id")
        .agg(
            F.count("*").alias("payments"),
            count_distinct("payment_sequential").alias("sequentials"),
        )
    )
    item_counts = (
        raw["order_items"].groupBy(text("order_id")).agg(F.count("*").alias("items"))
    )
    facts = union_all([orders, payment_counts, item_counts])
    return facts.groupBy("order_id").agg(
        *(F.max(column).alias(column) for column in facts.columns[1:])
    )


def _collect_violations(
    df: DataFrame, key: str, failure_counts: Mapping[str, Column]
) -> DataFrame:
    """Return one row per key and failed check, with the failure count."""
    checks = [
        struct(lit(name).alias("check_name"), count.cast("long").alias("failures"))
        for name, count in failure_counts.items()
    ]
    return df.select(col(key).alias("offending_key"), inline(array(*checks))).filter(
        "failures > 0"
    )


def offending_keys(raw: RawTables) -> DataFrame:
    """Return every missing, conflicting or unmatched account or order ID, with the check that it fails."""
    accounts = materialize(
        _summarise_exports_by_key(typed_customers(raw["customers"]), "customer_id")
    )
    export_count = col("exports")
    payment_count = col("payments")
    conflicting = col("conflicting")
    has_account_id = non_empty("customer_id")
    has_order_id = non_empty("order_id")
    order_exists = has_order_id & export_count.isNotNull()
    is_orphan = has_order_id & export_count.isNull()
    account_checks = {
        "customers_without_id": when(~has_account_id, export_count),
        "customer_ids_conflicting": has_account_id & conflicting,
    }
    order_checks = {
        "orders_without_id": when(~has_order_id, export_count),
        "payments_without_id": when(~has_order_id, payment_count),
        "order_ids_conflicting": has_order_id & conflicting,
        "orders_without_customer": order_exists & isnull("known_account"),
        "orders_without_payment": order_exists & payment_count.isNull(),
        "payments_without_order": when(is_orphan, payment_count),
        "items_without_order": when(is_orphan, col("items")),
        "payments_repeated": when(has_order_id, payment_count - col("sequentials")),
    }
    order_violations = _collect_violations(
        _build_order_facts(raw, accounts), "order_id", order_checks
    )
    return _collect_violations(accounts, "customer_id", account_checks).union(
        order_violations
    )


def raw_key_audit(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count failures per key check and write the failing keys to the ``offending_keys`` directory."""
    violations = write_output(
        offending_keys(open_lake(spark, lake_dir)), "offending_keys", output_dir
    )
    counts = violations.agg(
        *(
            total("failures", where=col("check_name") == check).alias(check)
            for check in KEY_CHECKS
        )
    )
    return counts.unpivot([], list(KEY_CHECKS), "check_name", "failures")
