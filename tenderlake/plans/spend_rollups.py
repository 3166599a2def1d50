"""Order- and account-level spend rollups, persisted so that a new load recomputes only the affected orders."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    inline_outer,
    isnotnull,
    posexplode,
    sort_array,
    struct,
    when,
)

from tenderlake.functions.money import TOTAL_TYPE, sum_measures
from tenderlake.functions.values import non_empty, text
from tenderlake.marts.cleaning import get_booked_payments, typed_customers
from tenderlake.marts.customers import ADDRESS_KEYS
from tenderlake.marts.rollup import PERSON_KEY, SPEND_MEASURES
from tenderlake.operators.joins import union_all
from tenderlake.sinks.incremental import KeyedTable
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import RawTables

# Key spend by payment type and max installments, because a max cannot be retracted when an order changes account.
_SPEND_KEY = ("payment_type", "max_installments")
_SPEND_FIELDS = f"payment_type: string, max_installments: int, payments: bigint, total_payment_value: {TOTAL_TYPE}"
_ORDER_ROLLUP_SCHEMA = f"order_id string, customer_id string, spend array<struct<{_SPEND_FIELDS}>>, loads array<date>"
_ACCOUNT_ROLLUP_SCHEMA = (
    f"customer_id string, {PERSON_KEY} string, customer_city string, customer_state string, "
    f"spend array<struct<{_SPEND_FIELDS}, total_orders: bigint>>"
)


def _build_order_rollup(raw: RawTables, only: DataFrame | None = None) -> DataFrame:
    """Return each order's account, spend and the load dates (``loads``) of its order and payment records."""
    load_dates = collect_set("load_date").alias("loads")
    spend_entry = struct(
        "payment_type",
        F.max("payment_installments").alias("max_installments"),
        count("*").alias("payments"),
        F.sum("payment_value").alias("total_payment_value"),
    )
    grouped_payments = get_booked_payments(raw["order_payments"], "load_date").groupBy(
        "order_id", "payment_type"
    )
    grouped_orders = (
        raw["orders"].filter(non_empty("order_id")).groupBy(text("order_id"))
    )
    account_id = F.min(text("customer_id")).alias("customer_id")
    combined_df = union_all(
        [
            grouped_payments.agg(spend_entry.alias("entry"), load_dates),
            grouped_orders.agg(account_id, load_dates),
        ]
    )
    if only is not None:
        combined_df = combined_df.join(only, "order_id")
    return combined_df.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        sort_array(collect_list("entry")).alias("spend"),
        array_distinct(flatten(collect_list("loads"))).alias("loads"),
    )


def _compute_account_deltas(order_rollup_df: DataFrame, sign: int) -> DataFrame:
    """Return the orders' signed spend deltas for their accounts. Each order is counted under its first payment type."""
    exploded_df = order_rollup_df.filter(isnotnull("customer_id")).select(
        "customer_id", posexplode("spend")
    )
    spend_df = exploded_df.select(
        "customer_id", "col.*", (col("pos") == 0).cast("long").alias("total_orders")
    )
    return spend_df.withColumns(
        {
            measure: col(measure) if sign > 0 else -col(measure)
            for measure in SPEND_MEASURES
        }
    )


def _build_account_rollup(*dfs: DataFrame) -> DataFrame:
    """Aggregate rows with an address, spend or both into one row per account, keeping the address that sorts first."""
    min_address = F.min(when(isnotnull(PERSON_KEY), struct(*ADDRESS_KEYS))).alias(
        "address"
    )
    spend_by_key_df = (
        union_all(dfs)
        .groupBy("customer_id", *_SPEND_KEY)
        .agg(*sum_measures(*SPEND_MEASURES), min_address)
    )
    spend_entry = when(
        col("payments") > 0,
        struct(*_SPEND_KEY, "payments", "total_payment_value", "total_orders"),
    )
    accounts_df = spend_by_key_df.groupBy("customer_id").agg(
        F.min("address").alias("address"), collect_list(spend_entry).alias("spend")
    )
    return accounts_df.select("customer_id", "address.*", "spend")


class SpendRollups:
    """Order and account rollups stored in a directory. The caller assigns batch ids; rerunning a batch replaces it."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._orders = KeyedTable(
            spark, f"{base_dir}/order_spend", _ORDER_ROLLUP_SCHEMA, ["order_id"]
        )
        self._accounts = KeyedTable(
            spark, f"{base_dir}/account_spend", _ACCOUNT_ROLLUP_SCHEMA, ["customer_id"]
        )

    def initialise(self, raw: RawTables, batch_id: int) -> None:
        """Build both rollups from all rows in the lake."""
        self._orders.start_over(_build_order_rollup(raw), batch_id)
        spend_df = _compute_account_deltas(self._orders.read(batch_id + 1), 1)
        self._accounts.start_over(
            _build_account_rollup(spend_df, typed_customers(raw["customers"])), batch_id
        )

    def update(self, raw: RawTables, since: datetime.date, batch_id: int) -> DataFrame:
        """Apply the rows loaded on or after ``since`` and return the persons whose accounts are affected.

        Each affected order is re-aggregated from the loads that contain it, replacing its stored totals. This makes
        the update idempotent and avoids reading an account's other orders, however many it has.
        """
        incremental_raw = raw.loaded_since(since)
        affected_ids_df = union_all(
            incremental_raw[table].select(text("order_id"))
            for table in ("orders", "order_payments")
        ).distinct()
        old_orders_df = materialize(self._orders.rows_of(affected_ids_df, batch_id))
        load_dates = [
            load_date
            for [load_date] in old_orders_df.select(explode("loads"))
            .distinct()
            .collect()
        ]
        new_orders_df = materialize(
            _build_order_rollup(
                raw.loaded_on(load_dates, or_since=since), only=affected_ids_df
            )
        )
        self._orders.upsert(new_orders_df, batch_id)

        changes_df = union_all(
            [
                _compute_account_deltas(new_orders_df, 1),
                _compute_account_deltas(old_orders_df, -1),
                typed_customers(incremental_raw["customers"]),
            ]
        )
        old_accounts_df = materialize(
            self._accounts.rows_of(
                changes_df.select("customer_id").distinct(), batch_id
            )
        )
        new_accounts_df = materialize(
            _build_account_rollup(
                old_accounts_df.select(
                    "customer_id", *ADDRESS_KEYS, inline_outer("spend")
                ),
                changes_df,
            )
        )
        self._accounts.upsert(new_accounts_df, batch_id)
        return (
            old_accounts_df.select(PERSON_KEY)
            .union(new_accounts_df.select(PERSON_KEY))
            .filter(non_empty(PERSON_KEY))
            .distinct()
        )

    def spend_by_type(self, batch_id: int) -> DataFrame:
        """Return one row per spend entry after a batch, with the address, for accounts that have a person key."""
        return (
            self._accounts.read(batch_id + 1)
            .filter(non_empty(PERSON_KEY))
            .select(*ADDRESS_KEYS, inline("spend"))
        )
