"""A table of each order's latest exported state, maintained by upserting new loads."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, trunc, unix_date

from tenderlake.functions.values import non_empty
from tenderlake.marts.cleaning import order_precedence, typed_orders
from tenderlake.sinks.incremental import KeyedTable
from tenderlake.sinks.scratch import materialize, new_run_folder
from tenderlake.sources.lake import RawTables, open_lake

_SCHEMA = (
    "order_id string, customer_id string, order_status string, order_purchase_timestamp timestamp, "
    "first_load_date date, last_load_date date"
)


def _newest(states: DataFrame) -> DataFrame:
    """Deduplicate to the latest state per order.

    Only minima and maxima are used, so out-of-order or replayed batches do not change the result.
    """
    precedence = struct(
        (-unix_date("last_load_date")).alias("age"),
        *order_precedence(),
        "last_load_date",
    )
    latest_df = states.groupBy("order_id").agg(
        F.min(precedence).alias("newest"),
        F.min("first_load_date").alias("first_load_date"),
    )
    return latest_df.select("order_id", "newest.*", "first_load_date").drop(
        "age", "untimed"
    )


def _get_latest_order_states(raw_orders_df: DataFrame) -> DataFrame:
    orders_df = typed_orders(raw_orders_df.filter(non_empty("order_id")), "load_date")
    return _newest(
        orders_df.withColumns(
            {"first_load_date": col("load_date"), "last_load_date": col("load_date")}
        )
    )


class LatestOrders:
    """The ``orders_latest`` table stored in a directory. Each load writes only the orders it contains."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._table = KeyedTable(
            spark, f"{base_dir}/orders_latest", _SCHEMA, ["order_id"]
        )

    def read(self) -> DataFrame:
        """Return one row per order, with its first and last load dates."""
        return self._table.read()

    def merge(self, raw_orders_df: DataFrame) -> None:
        """Upsert orders. The merge is idempotent and safe to rerun after an interruption."""
        states_df = _get_latest_order_states(raw_orders_df)
        batch_id = self._table.next_batch()
        if batch_id == 0:
            self._table.upsert(states_df, batch_id)
        else:
            self._table.merge(materialize(states_df), _newest, batch_id)

    def initialise(self, raw: RawTables) -> None:
        """Run the initial load from all order exports in the lake."""
        self.merge(raw["orders"])

    def update(self, raw: RawTables, since: datetime.date) -> DataFrame:
        """Merge the exports loaded on or after ``since``, one calendar month at a time, and return the table."""
        incremental_df = raw.loaded_since(since)["orders"]
        month_ranges_df = incremental_df.select(
            trunc("load_date", "month"), F.last_day("load_date")
        ).distinct()
        for first_day, last_day in sorted(month_ranges_df.collect()):
            self.merge(
                incremental_df.filter(col("load_date").between(first_day, last_day))
            )
        return self.read()


def orders_latest_upsert(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str | None = None,
    since: datetime.date = datetime.date(2025, 12, 1),
) -> DataFrame:
    """Store the latest state of the orders loaded before ``since``, then upsert later loads month by month."""
    raw = open_lake(spark, lake_dir)
    table = LatestOrders(spark, output_dir or new_run_folder(spark, "orders_latest"))
    table.initialise(raw.loaded_before(since))
    return table.update(raw, since)
