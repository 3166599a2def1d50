"""Count orders by purchase hour from a stream of exports that contains duplicates and late-arriving rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    datediff,
    isnotnull,
    isnull,
    spark_partition_id,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tenderlake.functions.periods import utc_date
from tenderlake.functions.values import read_time, text
from tenderlake.sinks.incremental import KeyedTable
from tenderlake.sinks.scratch import new_run_folder
from tenderlake.sources.lake import open_lake
from tenderlake.streaming.job import GRACE_DAYS, StreamJob
from tenderlake.streaming.replay import replay

_SCHEMA = "window_start timestamp, window_end timestamp, total_orders bigint"


def _with_rejection_reason(orders: DataFrame) -> DataFrame:
    """Add the purchase timestamp, the load delay in days and a rejection ``reason``, which is null for valid rows."""
    reason = (
        when(text("order_id") == "", "no_order_id")
        .when(isnull("purchased_at"), "no_purchase_time")
        .when(col("days_to_load") > GRACE_DAYS, "late")
    )
    return (
        orders.withColumn("purchased_at", read_time("order_purchase_timestamp"))
        .withColumn("days_to_load", datediff("load_date", utc_date("purchased_at")))
        .withColumn("reason", reason)
    )


class HourlyOrders(StreamJob):
    """Count distinct orders per UTC hour, quarantining rejected rows in ``set_aside``.

    Rows must arrive in ``load_date`` order. Lateness depends on each row's own dates, never on its micro-batch. The
    watermark delay exceeds the maximum lateness of a valid row, so it only evicts state and never drops a row.
    """

    sources = ("orders",)
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._hours = KeyedTable(
            spark, f"{folder}/hourly_orders", _SCHEMA, ["window_start"]
        )

    def prepare(self, orders: DataFrame) -> DataFrame:
        valid_orders = (
            _with_rejection_reason(orders)
            .filter(isnull("reason"))
            .select("order_id", "purchased_at", "days_to_load")
        )
        # A purchase dated after its load date still counts, but must not advance the watermark into the future.
        watermarked = valid_orders.filter("days_to_load >= 0").withWatermark(
            "purchased_at", f"{GRACE_DAYS + 2} days"
        )
        purchases = watermarked.union(valid_orders.filter("days_to_load < 0"))
        # Deduplicate per input partition first, so a heavily duplicated order does not skew a single task.
        dedup_keys = ["order_id", "purchased_at"]
        partially_deduped = purchases.withColumn(
            "salt", spark_partition_id()
        ).dropDuplicates([*dedup_keys, "salt"])
        hourly_counts = (
            partially_deduped.dropDuplicates(dedup_keys)
            .groupBy(window("purchased_at", "1 hour"))
            .count()
        )
        return hourly_counts.select("window.start", "window.end", "count").toDF(
            "window_start", "window_end", "total_orders"
        )

    def writers(self, orders: DataFrame) -> dict[str, DataStreamWriter]:
        rejected_orders = (
            _with_rejection_reason(orders)
            .filter(isnotnull("reason"))
            .select(*orders.columns, "reason")
        )
        side_output = rejected_orders.writeStream.format("parquet").option(
            "path", f"{self.folder}/set_aside"
        )
        return {**super().writers(orders), "set_aside": side_output}

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch, batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()


def stream_hourly_orders(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the landed orders as a stream and return the final order counts by purchase hour."""
    job = HourlyOrders(spark, output_dir or new_run_folder(spark, "hourly_orders"))
    replay(job, open_lake(spark, lake_dir)["orders"])
    return job.read()
