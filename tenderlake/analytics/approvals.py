"""Payment approval delay metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_micros, when

from tenderlake.functions.money import safe_divide, total
from tenderlake.functions.values import read_time, text
from tenderlake.marts.cleaning import get_booked_payments, get_timestamped_orders
from tenderlake.operators.quantiles import rank_values, ranked_percentile
from tenderlake.sources.lake import open_lake

_MICROS_PER_SECOND = 1_000_000


def payment_approval_delay(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return the mean and exact p50 and p90 of the purchase-to-approval delay in seconds, per payment type.

    An order's approval time is the earliest valid one among its raw records. Orders that were never approved, or
    whose approval time precedes the purchase, count only toward ``total_orders``.
    """
    raw = open_lake(spark, lake_dir)
    approvals = (
        raw["orders"]
        .groupBy(text("order_id"))
        .agg(F.min(read_time("order_approved_at")).alias("approved_at"))
    )
    orders = get_timestamped_orders(raw["orders"]).join(approvals, "order_id")
    payment_types = (
        get_booked_payments(raw["order_payments"])
        .select("order_id", "payment_type")
        .distinct()
    )
    delay_micros = greatest(
        unix_micros("approved_at") - unix_micros("order_purchase_timestamp"), lit(-1)
    )
    delays = payment_types.join(orders, "order_id").withColumns(
        {"approved": delay_micros >= 0, "micros": delay_micros}
    )

    is_approved = col("approved")
    ranked = rank_values(delays, "micros", ["payment_type", "approved"])
    total_micros = total(
        col("micros").cast("decimal(20,0)") * col("ties"), where=is_approved
    )
    return (
        ranked.withColumn(
            "seconds", when(is_approved, col("micros") / _MICROS_PER_SECOND)
        )
        .groupBy("payment_type")
        .agg(
            total("ties").alias("total_orders"),
            total("ties", where=is_approved).alias("approved_orders"),
            (
                safe_divide(total_micros, total("ties", where=is_approved))
                / _MICROS_PER_SECOND
            ).alias("avg_seconds"),
            ranked_percentile("seconds", 50).alias("p50_seconds"),
            ranked_percentile("seconds", 90).alias("p90_seconds"),
        )
    )
