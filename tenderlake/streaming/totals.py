"""Running totals over the payment stream: per payment method, per day and state, and per customer.

Late payments must always be counted, so these jobs use no watermark and accept out-of-order rows. Payments are
pre-aggregated per order and joined to orders within each micro-batch, because a join in the streaming query would
shuffle all payments of an order to one task. A payment stays pending until its order and customer have landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull

from tenderlake.functions.labels import payment_preference_key
from tenderlake.functions.money import (
    TOTAL_TYPE,
    cast_decimals_to_double,
    sum_measures,
    total,
)
from tenderlake.functions.values import non_empty
from tenderlake.marts.cleaning import (
    get_booked_payments,
    has_purchase_time,
    get_order_details,
)
from tenderlake.marts.payments import aggregate_by_payment_method
from tenderlake.marts.rollup import (
    PERSON_KEY,
    aggregate_order_spend,
    aggregate_order_spend_by_type,
    spend_measures,
)
from tenderlake.operators.joins import union_all
from tenderlake.sinks.folders import VersionedFolder
from tenderlake.sinks.incremental import KeyedTable
from tenderlake.sinks.scratch import new_run_folder
from tenderlake.sources.lake import RawTables, open_lake
from tenderlake.streaming.job import GRACE_DAYS, StreamJob
from tenderlake.streaming.order_matching import OrderMatcher
from tenderlake.streaming.replay import replay


class PaymentMethodTotals(StreamJob):
    """Payment count, total and mean per type and installment group. Spark's state store holds the few running sums."""

    output_mode = "complete"
    _SCHEMA = (
        "payment_type string, installment_group string, payments bigint, total_payment_value double, "
        "avg_payment_value double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._summaries = VersionedFolder(spark, f"{folder}/payment_method_totals")

    def prepare(self, payments: DataFrame) -> DataFrame:
        return cast_decimals_to_double(
            aggregate_by_payment_method(get_booked_payments(payments))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # A retried batch also gets a new version, so the version visible to readers is never overwritten.
        self._summaries.write(batch, self._summaries.latest() + 1)

    def read(self) -> DataFrame:
        return self._summaries.read(self._summaries.latest(), self._SCHEMA)


class DailyStateRevenue(StreamJob):
    """Payment totals per purchase date and state. Late payments restate their date, and only changed dates are upserted."""

    _KEYS = ("order_purchase_date", "customer_state")
    _SCHEMA = (
        f"order_purchase_date date, customer_state string, payments bigint, total_payment_value {TOTAL_TYPE}, "
        "late_payments bigint"
    )

    def __init__(self, spark: SparkSession, folder: str, lake_dir: str):
        super().__init__(spark, folder)
        self._days = KeyedTable(
            spark, f"{folder}/daily_state_revenue", self._SCHEMA, self._KEYS
        )
        self._orders = OrderMatcher(spark, folder, lake_dir, self._located_orders)

    def _located_orders(self, raw: RawTables) -> DataFrame:
        orders = get_order_details(raw, "customer_state").filter(
            has_purchase_time() & non_empty("customer_state")
        )
        return orders.select("order_id", *self._KEYS)

    def prepare(self, payments: DataFrame) -> DataFrame:
        return get_booked_payments(payments, "load_date").drop(
            "payment_sequential", "payment_type", "installment_group"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        is_late = datediff("load_date", "order_purchase_date") > GRACE_DAYS
        increments = (
            self._orders.match(aggregate_order_spend(batch, ["load_date"]), batch_id)
            .groupBy(*self._KEYS)
            .agg(
                *sum_measures("payments", "total_payment_value"),
                total("payments", where=is_late).alias("late_payments"),
            )
        )
        self._days.merge(
            self.work_table("increments", increments), self._add_up, batch_id
        )

    def _add_up(self, daily_totals: DataFrame) -> DataFrame:
        return daily_totals.groupBy(*self._KEYS).agg(
            *sum_measures("payments", "total_payment_value", "late_payments")
        )

    def read(self) -> DataFrame:
        return cast_decimals_to_double(self._days.read())


class CustomerValue(StreamJob):
    """Total spend, order count, preferred payment type and last purchase date per unique customer.

    The stored table has one row per customer and payment type, which is all that later batches need. Spark's state
    store tracks the payment count per order, so an order paid across batches is counted once and row size does not
    grow with a customer's order count.
    """

    output_mode = "update"
    _KEYS = (PERSON_KEY, "payment_type")
    _SCHEMA = (
        f"{PERSON_KEY} string, payment_type string, payments bigint, total_orders bigint, total_payment_value {TOTAL_TYPE}, "
        "max_installments int, last_purchase_date date"
    )

    def __init__(self, spark: SparkSession, folder: str, lake_dir: str):
        super().__init__(spark, folder)
        self._customers = KeyedTable(
            spark, f"{folder}/customer_spend", self._SCHEMA, self._KEYS
        )
        self._orders = OrderMatcher(spark, folder, lake_dir, self._identified_orders)

    @staticmethod
    def _identified_orders(raw: RawTables) -> DataFrame:
        orders = get_order_details(raw, PERSON_KEY).filter(non_empty(PERSON_KEY))
        return orders.select(
            "order_id",
            PERSON_KEY,
            col("order_purchase_date").alias("last_purchase_date"),
        )

    def prepare(self, payments: DataFrame) -> DataFrame:
        booked = get_booked_payments(payments).select(
            "order_id", "payment_type", "payment_installments", "payment_value"
        )
        return union_all(
            [
                booked,
                booked.groupBy("order_id").agg(count("*").alias("payments_so_far")),
            ]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        staged = self.work_table("rows", batch)
        is_count_row = isnotnull("payments_so_far")
        spend = aggregate_order_spend_by_type(staged.filter(~is_count_row))
        is_new_order = F.sum("payments").over(Window.partitionBy("order_id")) == col(
            "payments_so_far"
        )
        with_counts = spend.join(
            staged.filter(is_count_row).select("order_id", "payments_so_far"),
            "order_id",
        )
        increments = with_counts.withColumn(
            "total_orders", col("total_orders") * is_new_order.cast("int")
        ).select(*spend.columns)
        self._customers.merge(
            self._add_up(self._orders.match(increments, batch_id)),
            self._add_up,
            batch_id,
        )

    @staticmethod
    def _measures() -> list[Column]:
        return [
            *spend_measures(),
            F.max("last_purchase_date").alias("last_purchase_date"),
        ]

    def _add_up(self, spend: DataFrame) -> DataFrame:
        return spend.groupBy(*self._KEYS).agg(*self._measures())

    def read(self) -> DataFrame:
        preferred_type = F.min(payment_preference_key(col("total_payment_value")))[
            "payment_type"
        ].alias("preferred_payment_type")
        customers = (
            self._customers.read()
            .groupBy(PERSON_KEY)
            .agg(*self._measures(), preferred_type)
        )
        metric_cols = [
            "total_payment_value",
            "total_orders",
            "max_installments",
            "preferred_payment_type",
        ]
        return cast_decimals_to_double(
            customers.select(PERSON_KEY, *metric_cols, "last_purchase_date")
        )


def stream_payment_method_totals(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the landed payments into running totals per payment method and return the final summary."""
    job = PaymentMethodTotals(
        spark, output_dir or new_run_folder(spark, "payment_method_totals")
    )
    replay(job, open_lake(spark, lake_dir)["order_payments"])
    return job.read()


def stream_daily_state_revenue(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the landed payments and return the final totals per purchase date and state."""
    job = DailyStateRevenue(
        spark, output_dir or new_run_folder(spark, "daily_state_revenue"), lake_dir
    )
    replay(job, open_lake(spark, lake_dir)["order_payments"])
    return job.read()


def stream_customer_value(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the landed payments and return the final spend metrics per unique customer."""
    job = CustomerValue(
        spark, output_dir or new_run_folder(spark, "customer_value"), lake_dir
    )
    replay(job, open_lake(spark, lake_dir)["order_payments"])
    return job.read()
