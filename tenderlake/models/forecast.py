"""Linear trend forecast of monthly payment value by state, with a backtest of its accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, zeroifnull

from tenderlake.errors import UsageError
from tenderlake.functions.money import (
    cast_decimals_to_double,
    mean_amount,
    safe_divide,
    total,
)
from tenderlake.functions.periods import month_label, month_number
from tenderlake.marts.cleaning import get_timestamped_orders
from tenderlake.marts.rollup import aggregate_spend_by_state
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import RawTables, open_lake


def _aggregate_monthly_sales(raw: RawTables) -> tuple[DataFrame, range]:
    """Return sales by state and ``month`` index, and the range from the first to the last month with sales."""
    orders = get_timestamped_orders(raw["orders"]).withColumn(
        "month", month_number("order_purchase_date")
    )
    sales = materialize(aggregate_spend_by_state(raw, ["month"], orders=orders))
    first_month, last_month = sales.agg(F.min("month"), F.max("month")).first()
    return sales, (
        range(0) if first_month is None else range(first_month, last_month + 1)
    )


def forecast_linear_trend(
    sales: DataFrame, train_months: range, months_ahead: int
) -> DataFrame:
    """Fit a linear trend per state over ``train_months`` and extrapolate it, clipping forecasts at 0.

    Months without sales count as 0. They need no rows, because consecutive months have a known mean and variance
    and a 0 adds nothing to either sum. ``last_value`` is the state's value in the last training month.
    """
    value = col("total_payment_value")
    month = col("month")
    first_month = train_months.start
    last_month = train_months.stop - 1
    num_months = len(train_months)
    state_stats = (
        sales.filter(month.between(first_month, last_month))
        .groupBy("customer_state")
        .agg(
            mean_amount(F.sum(value), lit(num_months)).alias("mean"),
            F.sum(value * (2 * month - (first_month + last_month))).alias("moment"),
            total(value, where=month == last_month).alias("last_value"),
        )
    )
    slope = zeroifnull(
        safe_divide(6 * col("moment"), lit(num_months * (num_months**2 - 1)))
    )
    trend = col("mean") + slope * (month - (first_month + last_month) / 2)
    future_df = state_stats.withColumn(
        "month", explode(lit([last_month + 1 + step for step in range(months_ahead)]))
    )
    return future_df.withColumns(
        {"monthly_slope": slope, "forecast_value": greatest(trend, lit(0.0))}
    )


def state_revenue_forecast(
    spark: SparkSession, lake_dir: str, months_ahead: int = 3
) -> DataFrame:
    """Forecast each state's payment value for the next ``months_ahead`` months from its linear trend."""
    sales, months = _aggregate_monthly_sales(open_lake(spark, lake_dir))
    return forecast_linear_trend(sales, months, months_ahead).select(
        "customer_state",
        month_label(col("month")).alias("forecast_month"),
        "monthly_slope",
        "forecast_value",
    )


def state_forecast_backtest(
    spark: SparkSession, lake_dir: str, held_out: int = 3
) -> DataFrame:
    """Backtest each state's forecast, using the last ``held_out`` months as the holdout period.

    ``trend_error`` sums the forecast's absolute errors, and ``flat_error`` those of a naive baseline that repeats the
    last training month. A forecast that does not beat the baseline is unreliable. States with no sales before the
    holdout period are excluded.
    """
    if held_out < 1:
        raise UsageError("held_out must be at least one month")
    sales, months = _aggregate_monthly_sales(open_lake(spark, lake_dir))
    forecasts = forecast_linear_trend(sales, months[:-held_out], held_out).join(
        sales, ["customer_state", "month"], "left"
    )
    actual = zeroifnull("total_payment_value")
    errors = forecasts.groupBy("customer_state").agg(
        F.sum(actual).alias("actual_value"),
        F.sum("forecast_value").alias("forecast_value"),
        F.sum(F.abs(col("forecast_value") - actual)).alias("trend_error"),
        F.sum(F.abs(col("last_value") - actual)).alias("flat_error"),
    )
    return cast_decimals_to_double(errors)
