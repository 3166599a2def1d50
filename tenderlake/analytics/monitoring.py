"""Daily revenue anomaly detection and monthly high-value segment migration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    stddev_samp,
    when,
)

from tenderlake.functions.labels import HIGH_VALUE_PERCENTILE, value_segment
from tenderlake.functions.money import cast_decimals_to_double, mean_amount, safe_divide
from tenderlake.marts.cleaning import get_timestamped_orders
from tenderlake.marts.rollup import (
    PERSON_KEY,
    aggregate_person_spend,
    aggregate_spend_by_state,
)
from tenderlake.operators.quantiles import rank_values, ranked_percentile
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import open_lake

NEW_CUSTOMER = "New"

_DAY = "order_purchase_date"
_MONTH = "order_purchase_month"


def daily_revenue_monitor(
    spark: SparkSession,
    lake_dir: str,
    baseline_days: int = 28,
    alert_score: float = 3.0,
) -> DataFrame:
    """Return payment value per state and calendar day, flagging anomalies by z-score against a trailing baseline.

    The windows run over daily totals, so their size is bounded by the number of days, not a state's payment volume.
    """
    raw = open_lake(spark, lake_dir)
    state_window = Window.partitionBy("customer_state").orderBy(_DAY)
    value = col("total_payment_value")
    daily_totals = aggregate_spend_by_state(
        raw, [_DAY], orders=get_timestamped_orders(raw["orders"])
    )
    gap_end = coalesce(date_sub(lead(_DAY).over(state_window), 1), _DAY)
    filled_totals = (
        daily_totals.withColumn("quiet_until", gap_end)
        .withColumn("day", explode(sequence(_DAY, "quiet_until")))
        .select(
            "customer_state",
            col("day").alias(_DAY),
            when(col("day") == col(_DAY), value)
            .otherwise(0)
            .alias("total_payment_value"),
        )
    )
    baseline_window = state_window.rowsBetween(-baseline_days, -1)
    has_history = row_number().over(state_window) > baseline_days
    baseline = when(
        has_history, mean_amount(F.sum(value).over(baseline_window), lit(baseline_days))
    )
    z_score = safe_divide(value - baseline, stddev_samp(value).over(baseline_window))
    scored = filled_totals.withColumns({"baseline": baseline, "z_score": z_score})
    return cast_decimals_to_double(
        scored.withColumn("alert", coalesce(F.abs("z_score") > alert_score, lit(False)))
    )


def _count_persons_by_running_total(
    activity: DataFrame, months: DataFrame
) -> DataFrame:
    """Count ``persons`` by current and previous-month running total for each month index (``step``).

    A running total is constant between purchases. Persons with identical intervals and totals are aggregated before
    the intervals are exploded into months, and the exploded rows are aggregated again before any shuffle.
    """
    person_window = Window.partitionBy(PERSON_KEY).orderBy("step")
    total_spend = F.sum("total_payment_value")
    intervals = activity.join(broadcast(months), _MONTH).select(
        col("step").alias("start"),
        coalesce(lead("step").over(person_window) - 1, "last_step").alias("end"),
        total_spend.over(person_window).alias("running"),
        total_spend.over(
            person_window.rowsBetween(Window.unboundedPreceding, -1)
        ).alias("previous"),
    )
    interval_counts = materialize(
        intervals.groupBy(*intervals.columns).agg(count("*").alias("persons"))
    )
    exploded = interval_counts.withColumn("step", explode(sequence("start", "end")))
    previous_total = when(col("step") == col("start"), col("previous")).otherwise(
        col("running")
    )
    return exploded.select(
        "step", "running", previous_total.alias("previous"), "persons"
    )


def segment_migration_monthly(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Count persons who enter, stay in or leave the high-value segment each month, based on cumulative spend."""
    raw = open_lake(spark, lake_dir)
    monthly_spend = aggregate_person_spend(
        raw, [_MONTH], orders=get_timestamped_orders(raw["orders"])
    )
    activity = materialize(
        monthly_spend.select(PERSON_KEY, _MONTH, "total_payment_value")
    )
    # The unpartitioned windows and broadcast tables hold only one row per calendar month.
    month_window = Window.orderBy(_MONTH)
    month_index_cols = {
        "step": row_number().over(month_window),
        "last_step": count("*").over(Window.partitionBy()).cast("int"),
    }
    months = materialize(
        activity.select(_MONTH).distinct().withColumns(month_index_cols)
    )

    running_totals = _count_persons_by_running_total(activity, months)
    thresholds = (
        rank_values(running_totals, "running", ["step"], weight="persons")
        .groupBy("step")
        .agg(ranked_percentile("running", HIGH_VALUE_PERCENTILE).alias("threshold"))
        .join(months, "step")
        .withColumn("previous_threshold", lag("threshold").over(month_window))
    )
    previous_segment = value_segment(col("previous"), col("previous_threshold"))
    transitions = running_totals.join(
        broadcast(materialize(thresholds)), "step"
    ).groupBy(
        _MONTH,
        when(isnull("previous"), NEW_CUSTOMER)
        .otherwise(previous_segment)
        .alias("from_segment"),
        value_segment(col("running"), col("threshold")).alias("to_segment"),
    )
    return cast_decimals_to_double(
        transitions.agg(
            F.sum("persons").alias("total_customers"),
            F.max("threshold").alias("threshold"),
        )
    )
