"""Streaming alerts for high-value payments and for payments with no matching order.

Both jobs expect each stream in ``load_date`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    date_sub,
    datediff,
    exists,
    explode,
    isnull,
    lit,
    trunc,
)

from tenderlake.functions.labels import HIGH_VALUE_PERCENTILE
from tenderlake.functions.money import cast_decimals_to_double
from tenderlake.functions.values import AMOUNT_TYPE, non_empty
from tenderlake.marts.cleaning import get_booked_payments
from tenderlake.operators.joins import skew_join, union_all
from tenderlake.operators.quantiles import rank_values, ranked_percentile
from tenderlake.sinks.incremental import BatchTable
from tenderlake.sinks.scratch import new_run_folder
from tenderlake.sources.lake import open_lake
from tenderlake.streaming.job import GRACE_DAYS, StreamJob
from tenderlake.streaming.replay import replay


class HighValueAlerts(StreamJob):
    """Flag payments at or above the exact 80th percentile of all payments loaded in earlier months.

    History is stored as counts by month and value. Each month's threshold is computed once, when its first payment
    arrives. The first month has no history and raises no alerts.
    """

    _SCHEMA = (
        "order_id string, payment_sequential int, payment_type string, payment_value double, load_date date, "
        "threshold double"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._counts = BatchTable(
            spark,
            f"{folder}/value_counts",
            f"month date, payment_value {AMOUNT_TYPE}, count bigint",
        )
        self._thresholds = BatchTable(
            spark, f"{folder}/thresholds", f"month date, threshold {AMOUNT_TYPE}"
        )
        self._alerts = BatchTable(spark, f"{folder}/high_value_alerts", self._SCHEMA)

    def prepare(self, payments: DataFrame) -> DataFrame:
        booked_payments = get_booked_payments(payments, "load_date").drop(
            "payment_installments", "installment_group"
        )
        return booked_payments.withColumn("month", trunc("load_date", "month"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        counts = self._counts.append(
            batch.groupBy("month", "payment_value").count(), batch_id
        )
        existing_thresholds = self._thresholds.read().filter(col("batch_id") < batch_id)
        new_months = [
            row.month
            for row in counts.select("month")
            .subtract(existing_thresholds.select("month"))
            .collect()
        ]
        if new_months:
            later_months = F.filter(lit(new_months), lambda month: month > col("month"))
            history = self._counts.read().select(
                "payment_value", "count", explode(later_months).alias("month")
            )
            threshold = ranked_percentile("payment_value", HIGH_VALUE_PERCENTILE).alias(
                "threshold"
            )
            ranked = rank_values(history, "payment_value", ["month"], weight="count")
            self._thresholds.append(ranked.groupBy("month").agg(threshold), batch_id)
        # Safe to broadcast: there is only one threshold per calendar month.
        with_threshold = batch.join(broadcast(self._thresholds.read()), "month")
        self._alerts.append(
            with_threshold.filter("payment_value >= threshold"), batch_id
        )

    def read(self) -> DataFrame:
        return self._alerts.read().drop("batch_id")


class UnmatchedPayments(StreamJob):
    """Flag payments with no matching order loaded within a week before or after the payment's load date.

    A payment stays pending until the order stream's latest load date passes its deadline, so it does not matter
    which stream runs ahead. State is stored in tables because Spark's stream-stream join would pair every duplicate
    payment with every duplicate order in a single task.
    """

    sources = ("order_payments", "orders")
    _SCHEMA = (
        "order_id string, payment_sequential int, payment_type string, payment_installments int, "
        "payment_value double, load_date date"
    )

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._orders = BatchTable(
            spark, f"{folder}/order_arrivals", "order_id string, arrived_on date"
        )
        self._open = BatchTable(
            spark, f"{folder}/open_payments", f"{self._SCHEMA}, overdue boolean"
        )
        self._unmatched = BatchTable(
            spark, f"{folder}/unmatched_payments", self._SCHEMA
        )

    def prepare(self, payments: DataFrame, orders: DataFrame) -> DataFrame:
        arrivals = orders.filter(non_empty("order_id")).select(
            "order_id", col("load_date").alias("arrived_on")
        )
        return union_all(
            [
                cast_decimals_to_double(
                    get_booked_payments(payments, "load_date").drop("installment_group")
                ),
                arrivals,
            ]
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        staged = self.work_table(
            "rows", union_all([self._waiting_after(batch_id - 1), batch])
        )
        self._orders.append(staged.select("order_id", "arrived_on").dropna(), batch_id)
        payments = staged.filter(isnull("arrived_on")).drop("arrived_on")
        open_payments = self._open.append(self._without_order(payments), batch_id)
        self._unmatched.append(open_payments.filter("overdue"), batch_id)

    def close(self) -> None:
        """Flush pending payments as unmatched. If the streams resume, the next batch overwrites this output."""
        last_batch_id = self._open.latest_batch()
        self._unmatched.append(self._waiting_after(last_batch_id), last_batch_id + 1)

    def read(self) -> DataFrame:
        return self._unmatched.read().drop("batch_id")

    def _without_order(self, payments: DataFrame) -> DataFrame:
        """Return payments not yet matched within the grace period, flagged ``overdue`` once it has expired."""
        # Filtering on a literal date lets the scan skip the files of all older batches.
        min_load_date = payments.agg(F.min("load_date")).first()[0]
        recent_orders = self._orders.read().filter(
            col("arrived_on") >= date_sub(lit(min_load_date), GRACE_DAYS)
        )
        # The set is bounded at one entry per calendar day, however often an order is exported.
        arrivals = recent_orders.groupBy("order_id").agg(
            collect_set("arrived_on").alias("days")
        )
        within_grace_period = exists(
            "days", lambda day: F.abs(datediff(day, "load_date")) <= GRACE_DAYS
        )
        is_overdue = (
            datediff(recent_orders.agg(F.max("arrived_on")).scalar(), "load_date")
            > GRACE_DAYS
        )
        unmatched = skew_join(payments, arrivals, "order_id").filter(
            isnull("days") | ~within_grace_period
        )
        return unmatched.withColumn("overdue", coalesce(is_overdue, lit(False)))

    def _waiting_after(self, batch_id: int) -> DataFrame:
        return (
            self._open.read()
            .filter((col("batch_id") == batch_id) & ~col("overdue"))
            .drop("batch_id", "overdue")
        )


def stream_high_value_alerts(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the landed payments as a stream and return those at or above their month's threshold."""
    job = HighValueAlerts(
        spark, output_dir or new_run_folder(spark, "high_value_alerts")
    )
    replay(job, open_lake(spark, lake_dir)["order_payments"])
    return job.read()


def stream_unmatched_payments(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the landed payments and orders as streams and return payments with no order within the grace period."""
    raw = open_lake(spark, lake_dir)
    job = UnmatchedPayments(
        spark, output_dir or new_run_folder(spark, "unmatched_payments")
    )
    replay(job, raw["order_payments"], raw["orders"])
    job.close()
    return job.read()
