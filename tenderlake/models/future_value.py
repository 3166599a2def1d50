"""Future spend forecast for existing customers: expected order count times expected order value.

Repeat rates are estimated by taking the customers as of one horizon before the cutoff and counting their subsequent
orders. The model is a small lookup table of rates, so fitting it on all customers takes two aggregations and no
iterations.
"""

from __future__ import annotations

import datetime
import logging
from collections import Counter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bool_or,
    broadcast,
    col,
    count,
    datediff,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    struct,
    when,
)

from tenderlake.errors import UsageError
from tenderlake.functions.money import (
    cast_decimals_to_double,
    to_decimal_amount,
    mean_amount,
    total,
)
from tenderlake.functions.values import non_empty
from tenderlake.marts.cleaning import get_timestamped_orders
from tenderlake.marts.rollup import PERSON_KEY, aggregate_account_spend
from tenderlake.models.features import TRAINING_CUTOFF
from tenderlake.operators.quantiles import percentile
from tenderlake.session import run_concurrently, create_small_df
from tenderlake.sinks.folders import replace_folder
from tenderlake.sinks.scratch import materialize, new_run_folder
from tenderlake.sources.lake import RawTables, open_lake

log = logging.getLogger(__name__)

# A customer is active for this many days after a purchase.
_ACTIVE_DAYS = 30
# Prior weight, in orders, for shrinking a repeat rate toward that of the next broader group.
_PRIOR_ORDERS = 20
# Prior weight, in orders, for shrinking a customer's average order value toward the global mean.
_PRIOR_BASKETS = 3


def _purchase_features_before(as_of_date: Column) -> Column:
    """Aggregate a person's purchases before ``as_of_date`` into a feature struct, or null if there are none.

    ``band`` is 0 for one order, 1 for two or three, 2 for four to seven, and so on.
    """
    days_ago = datediff(as_of_date, "order_purchase_date")
    order_count = total("total_orders", where=days_ago > 0)
    features = struct(
        order_count.alias("orders"),
        (length(F.bin(order_count)) - 1).alias("band"),
        bool_or(days_ago.between(1, _ACTIVE_DAYS)).alias("is_active"),
    )
    return when(order_count > 0, features)


def _build_customer_histories(
    raw: RawTables, cutoff: datetime.date, months: int
) -> DataFrame:
    """Return spend by period and purchase features for each person with a purchase before the cutoff.

    Features are computed as of the cutoff (``now``) and one horizon before it (``earlier``).
    """
    purchase_date = col("order_purchase_date")
    cutoff_date = lit(cutoff)
    lookback_start = add_months(cutoff_date, -months)
    horizon_end = add_months(cutoff_date, months)
    periods = {
        "history_value": purchase_date < cutoff_date,
        "recent_value": (lookback_start <= purchase_date)
        & (purchase_date < cutoff_date),
        "actual_value": (cutoff_date <= purchase_date) & (purchase_date < horizon_end),
    }
    daily_spend = aggregate_account_spend(
        raw, ["order_purchase_date"], orders=get_timestamped_orders(raw["orders"])
    ).filter(non_empty(PERSON_KEY))
    persons = daily_spend.groupBy(PERSON_KEY).agg(
        *(
            total("total_payment_value", where=in_period).alias(name)
            for name, in_period in periods.items()
        ),
        _purchase_features_before(lookback_start).alias("earlier"),
        _purchase_features_before(cutoff_date).alias("now"),
    )
    return persons.filter(isnotnull("now"))


def _estimate_repeat_rates(histories: DataFrame) -> DataFrame:
    """Estimate future orders per past order (``rate``) by ``band`` and ``is_active``. There are at most 63 bands.

    Each band's overall rate is shrunk toward that of the band below. Activity only redistributes that rate within the
    band, because the share of inactive customers grows with the age of the shop and would bias every forecast
    downward. If there were no customers one horizon earlier, the rate defaults to 1.
    """
    past_orders = Counter()
    repeat_orders = Counter()
    current_orders = Counter()
    train_groups = histories.filter(isnotnull("earlier")).groupBy(
        "earlier.band", "earlier.is_active"
    )
    new_orders = col("now.orders") - col("earlier.orders")
    for band, is_active, past_count, repeat_count in train_groups.agg(
        F.sum("earlier.orders"), F.sum(new_orders)
    ).collect():
        past_orders[band, is_active], repeat_orders[band, is_active] = (
            past_count,
            repeat_count,
        )
    for band, is_active, order_count in (
        histories.groupBy("now.band", "now.is_active")
        .agg(F.sum("now.orders"))
        .collect()
    ):
        current_orders[band, is_active] = order_count

    def smooth_rate(segments: list[tuple[int, bool]], prior: float) -> float:
        past_count, repeat_count = (
            sum(counts[segment] for segment in segments)
            for counts in (past_orders, repeat_orders)
        )
        return (repeat_count + _PRIOR_ORDERS * prior) / (past_count + _PRIOR_ORDERS)

    band_rate, rates = (
        repeat_orders.total() / past_orders.total() if past_orders else 1.0
    ), []
    for band in range(max((band + 1 for band, _ in current_orders), default=0)):
        segments = [(band, False), (band, True)]
        band_rate = smooth_rate(segments, band_rate)
        segment_rates = {
            segment: smooth_rate([segment], band_rate) for segment in segments
        }
        implied_orders = sum(
            current_orders[segment] * segment_rates[segment] for segment in segments
        )
        scale = (
            band_rate
            * sum(current_orders[segment] for segment in segments)
            / implied_orders
            if implied_orders
            else 1.0
        )
        rates += [(*segment, segment_rates[segment] * scale) for segment in segments]
    return create_small_df(
        histories.sparkSession, rates, "band int, is_active boolean, rate double"
    )


def _estimate_order_value(histories: DataFrame) -> Column:
    """Estimate the value of a person's next order. The result is never negative.

    The prior is the mean of per-person average order values, winsorized at the 99th percentile so that a single
    outlier cannot inflate every forecast.
    """
    spend = greatest("history_value", lit(0))
    order_count = col("now.orders")
    avg_order_values = histories.select(
        to_decimal_amount(spend / order_count).alias("basket")
    )
    capped_value = least(
        "basket",
        to_decimal_amount(lit(percentile(avg_order_values, "basket", 99).value)),
    )
    prior_mean = (
        avg_order_values.agg(mean_amount(F.sum(capped_value), count("*"))).first()[0]
        or 0.0
    )
    return (spend.cast("double") + _PRIOR_BASKETS * prior_mean) / (
        order_count + _PRIOR_BASKETS
    )


def evaluate_forecast(scores: DataFrame) -> DataFrame:
    """Compute expected and actual totals, and the mean absolute error of the model and a recent-spend baseline.

    The result has one row per band, identified by ``min_orders``, plus a grand total row where it is null.
    """
    actual = col("actual_value")
    return (
        scores.withColumn("min_orders", expr("shiftleft(1L, band)"))
        .rollup("min_orders")
        .agg(
            count("*").alias("persons"),
            F.sum("expected_value").alias("expected_total"),
            F.sum(actual).alias("actual_total"),
            avg(F.abs(col("expected_value") - actual)).alias("absolute_error"),
            avg(F.abs(col("recent_value") - actual)).alias("baseline_absolute_error"),
        )
    )


def customer_future_value(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = TRAINING_CUTOFF,
    months: int = 6,
) -> DataFrame:
    """Forecast spend over the ``months`` starting at ``cutoff`` for each person with an earlier purchase.

    The result also includes total spend before the cutoff, spend in the ``months`` just before it, and actual spend.
    Purchases on or after the cutoff are used only for evaluation. Writes ``scores`` and ``quality`` to ``output_dir``.
    """
    if months < 1:
        raise UsageError("A forecast needs at least one month")
    histories = materialize(
        _build_customer_histories(open_lake(spark, lake_dir), cutoff, months)
    )
    rates, order_value = run_concurrently(
        spark,
        [
            lambda: _estimate_repeat_rates(histories),
            lambda: _estimate_order_value(histories),
        ],
    )
    histories_with_rates = histories.select("*", "now.band", "now.is_active").join(
        broadcast(rates), ["band", "is_active"]
    )
    expected_value = (col("rate") * col("now.orders") * order_value).alias(
        "expected_value"
    )
    scores = cast_decimals_to_double(
        histories_with_rates.select(
            PERSON_KEY,
            "history_value",
            "recent_value",
            "actual_value",
            expected_value,
            "band",
        )
    )

    output_dir = output_dir or new_run_folder(spark, "customer_future_value")
    scores = replace_folder(scores, f"{output_dir}/scores")
    metrics = replace_folder(evaluate_forecast(scores), f"{output_dir}/quality")
    if (
        overall_metrics := metrics.filter(isnull("min_orders"))
        .drop("min_orders")
        .first()
    ):
        log.info(
            "Quality on the %d months from %s on: %s",
            months,
            cutoff,
            overall_metrics.asDict(),
        )
    return scores.drop("band")
