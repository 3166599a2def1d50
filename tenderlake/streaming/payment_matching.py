"""Buffer each streamed payment until its order and customer have arrived, then release it exactly once."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from tenderlake.functions.money import cast_decimals_to_double
from tenderlake.functions.periods import utc_date
from tenderlake.functions.values import non_empty
from tenderlake.marts.cleaning import (
    get_booked_payments,
    order_precedence,
    typed_customers,
    typed_orders,
)
from tenderlake.marts.rollup import PERSON_KEY
from tenderlake.operators.joins import skew_join, union_all
from tenderlake.session import run_concurrently
from tenderlake.sinks.folders import VersionedFolder
from tenderlake.sinks.incremental import BatchTable, BucketedLog
from tenderlake.sinks.scratch import new_run_folder
from tenderlake.sources.lake import open_lake
from tenderlake.streaming.job import StreamJob
from tenderlake.streaming.replay import replay

_PAYMENT_SCHEMA = (
    "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double, "
    "load_date date"
)
_RELEASED_SCHEMA = f"{_PAYMENT_SCHEMA}, released_date date, {PERSON_KEY} string, customer_state string, order_purchase_date date"
_WATERMARK_SCHEMA = "orders date, customers date"


def _build_version_history(loads: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history of ``record`` per key. ``valid_to`` is exclusive, and null for the current version.

    The effective record is the minimum loaded so far. The window processes at most one row per key and calendar day.
    """
    window = Window.partitionBy(key).orderBy("valid_from")
    record = col("record")
    daily_records = loads.groupBy(key, col("load_date").alias("valid_from")).agg(
        F.min(record).alias("record")
    )
    with_previous = daily_records.withColumn(
        "before", F.min(record).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )
    changes = with_previous.filter("before IS NULL OR record < before")
    return changes.select(
        key, "record.*", "valid_from", lead("valid_from").over(window).alias("valid_to")
    )


def _is_unexpired(valid_to: Column, as_of_date: Column) -> Column:
    return valid_to.isNull() | (as_of_date < valid_to)


class PaymentMatching(StreamJob):
    """Release each payment on the first load date, on or after its own, when both its order and customer are available.

    The payment is enriched with their values as of that date, so later exports never change it. Unmatched payments
    stay pending indefinitely. Orders and customers must each arrive in ``load_date`` order. A date is complete once
    both streams' watermarks have passed it, or after :meth:`close`. Payments are released only for complete dates, so
    the result does not depend on batch boundaries or on which stream is ahead.

    State is stored in tables because Spark's stream-stream join would pair every duplicate payment with every
    duplicate order in one task, and without a time bound would never evict a payment. Each batch and each close is
    one step, which writes the released payments and then commits by writing the pending ones.
    """

    sources = ("order_payments", "orders", "customers")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._orders = BucketedLog(spark, f"{folder}/order_loads", "order_id")
        self._customers = BucketedLog(spark, f"{folder}/customer_loads", "customer_id")
        self._clocks = VersionedFolder(spark, f"{folder}/clocks")
        # Batch n is step 2n and a subsequent close is step 2n + 1, so each step reads one of the previous two.
        self._waiting = VersionedFolder(spark, f"{folder}/waiting_payments", keep=3)
        self._released = BatchTable(
            spark, f"{folder}/released_payments", _RELEASED_SCHEMA
        )

    def prepare(
        self, payments: DataFrame, orders: DataFrame, customers: DataFrame
    ) -> DataFrame:
        order = struct(*order_precedence()).alias("order")
        customer = struct(PERSON_KEY, "customer_city", "customer_state").alias(
            "customer"
        )
        streams = [
            cast_decimals_to_double(
                get_booked_payments(payments, "load_date").drop("installment_group")
            ),
            typed_orders(orders, "load_date").select("order_id", "load_date", order),
            typed_customers(customers, "load_date").select(
                "customer_id", "load_date", customer
            ),
        ]
        return union_all(
            df.withColumn("source", lit(name))
            for name, df in zip(self.sources, streams)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        step = 2 * batch_id
        if self._waiting.latest() < self._released.latest_batch() < step:
            # Recover from a close() that was interrupted after it started releasing payments.
            self.close()
        staged = self.work_table("rows", batch)
        payments, orders, customers = (
            staged.filter(col("source") == name) for name in self.sources
        )
        tasks = [
            partial(self._advance_clocks, staged, batch_id),
            partial(
                self._log_loads,
                self._orders,
                orders.filter(non_empty("order_id")),
                "order",
                batch_id,
            ),
            partial(self._log_loads, self._customers, customers, "customer", batch_id),
        ]
        is_complete, *_ = run_concurrently(self.spark, tasks)
        pending = self._waiting_before(step)
        self._settle(
            pending.union(payments.select(*pending.columns)), is_complete, step
        )

    def close(self) -> None:
        """Treat all dates received so far as complete. The streams can then continue with later dates."""
        step = self._waiting.latest() + 1
        if step % 2:
            self._settle(self._waiting_before(step), lit(True), step)

    def released(self) -> DataFrame:
        """Return the released payments. The table is append-only, with an increasing ``batch_id``."""
        return self._released.read().filter(col("batch_id") <= self._waiting.latest())

    def waiting(self) -> DataFrame:
        """Return the payments that are still pending."""
        return self._waiting.read(self._waiting.latest(), _PAYMENT_SCHEMA)

    def read(self) -> DataFrame:
        return union_all([self.released().drop("batch_id"), self.waiting()])

    @staticmethod
    def _log_loads(
        log: BucketedLog, exports: DataFrame, record_col: str, batch_id: int
    ) -> None:
        log.append(
            exports.groupBy(log.key, "load_date").agg(
                F.min(record_col).alias("record")
            ),
            batch_id,
        )

    def _advance_clocks(self, batch: DataFrame, batch_id: int) -> Column:
        """Store the order and customer watermarks (latest load dates). Return a predicate: both exceed ``released_date``."""
        previous = self._clocks.read(batch_id - 1, _WATERMARK_SCHEMA)
        load_dates = batch.select(
            *(
                when(col("source") == name, col("load_date"))
                for name in previous.columns
            )
        )
        self._clocks.write(
            previous.union(load_dates).agg(
                *(F.max(name).alias(name) for name in previous.columns)
            ),
            batch_id,
        )
        order_watermark, customer_watermark = self._clocks.read(
            batch_id, _WATERMARK_SCHEMA
        ).first()
        return (col("released_date") < lit(order_watermark)) & (
            col("released_date") < lit(customer_watermark)
        )

    def _settle(self, payments: DataFrame, is_complete: Column, step: int) -> None:
        """Release the payments that match on a complete date and keep the rest pending."""
        period = get(
            F.filter(
                "periods",
                lambda period: _is_unexpired(period["valid_to"], col("load_date")),
            ),
            0,
        )
        matched = (
            skew_join(payments, self._matched_periods(payments), "order_id")
            .withColumn("period", period)
            .select(*payments.columns, "period.*")
            .withColumn("released_date", greatest("load_date", "valid_from"))
            .withColumn(
                "is_due", isnotnull("valid_from") & is_complete.eqNullSafe(True)
            )
        )
        matched = self.work_table("matched", matched)
        self._released.append(matched.filter("is_due"), step)
        self._waiting.write(
            matched.filter("NOT is_due").select(*payments.columns), step
        )

    def _matched_periods(self, payments: DataFrame) -> DataFrame:
        """Return the ``periods`` in which each order in ``payments`` has a matching customer, earliest first.

        Periods do not overlap, so an order has at most one per load date.
        """
        orders = self.work_table(
            "orders", _build_version_history(self._orders.rows_of(payments), "order_id")
        )
        customers = _build_version_history(
            self._customers.rows_of(orders), "customer_id"
        )
        customer_periods = customers.withColumnsRenamed(
            {"valid_from": "known_from", "valid_to": "known_to"}
        )
        overlap = {
            "valid_from": greatest("valid_from", "known_from"),
            "valid_to": least("valid_to", "known_to"),
        }
        purchase_date = utc_date("order_purchase_timestamp").alias(
            "order_purchase_date"
        )
        period = struct(
            "valid_from", "valid_to", PERSON_KEY, "customer_state", purchase_date
        )
        return (
            skew_join(orders, customer_periods, "customer_id", "inner")
            .withColumns(overlap)
            .filter(_is_unexpired(col("valid_to"), col("valid_from")))
            .groupBy("order_id")
            .agg(sort_array(collect_list(period)).alias("periods"))
        )

    def _waiting_before(self, step: int) -> DataFrame:
        return self._waiting.read(self._waiting.latest(before=step), _PAYMENT_SCHEMA)


def stream_payment_matching(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the landed payments, orders and customers, and return each payment with its release date.

    Payments still pending at the end have a null ``released_date``, customer key, state and purchase date.
    """
    raw = open_lake(spark, lake_dir)
    job = PaymentMatching(
        spark, output_dir or new_run_folder(spark, "payment_matching")
    )
    replay(job, *(raw[source] for source in job.sources))
    job.close()
    return job.read()
