"""Customer lifecycle analytics: cohort retention, RFM scores, revenue concentration and retention targets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    explode,
    first,
    greatest,
    least,
    sequence,
    unix_date,
)

from tenderlake.functions.labels import is_high_value
from tenderlake.functions.money import (
    cast_decimals_to_double,
    mean_amount,
    safe_divide,
    sum_measures,
    integer_divide,
)
from tenderlake.functions.periods import month_label, month_number
from tenderlake.functions.values import non_empty
from tenderlake.marts.cleaning import get_timestamped_orders, get_orders_with_dates
from tenderlake.marts.customers import (
    aggregate_account_spend_by_type,
    build_address_profiles,
    segment_addresses,
)
from tenderlake.marts.rollup import (
    PERSON_KEY,
    aggregate_account_spend,
    aggregate_person_spend,
)
from tenderlake.operators.quantiles import percentile_band, rank_values
from tenderlake.operators.selection import top_n_per_group
from tenderlake.session import run_concurrently
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import open_lake

_QUINTILES = (20, 40, 60, 80)


def _last_purchase(date_col: str = "last_purchase_date") -> Column:
    return F.max(date_col).alias("last_purchase_date")


def _days_since_purchase(all_customers: DataFrame) -> Column:
    """Return the days since each row's last purchase, as of the latest purchase date in ``all_customers``."""
    return datediff(all_customers.agg(_last_purchase()).scalar(), "last_purchase_date")


def cohort_retention(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return monthly active customers, retention and spend for each first-purchase-month cohort."""
    raw = open_lake(spark, lake_dir)
    orders = get_timestamped_orders(raw["orders"]).withColumn(
        "month", month_number("order_purchase_date")
    )
    first_month = F.min("month").over(Window.partitionBy(PERSON_KEY))
    cohort_activity = (
        aggregate_person_spend(raw, ["month"], orders=orders)
        .withColumn("cohort", first_month)
        .groupBy("cohort", (col("month") - col("cohort")).alias("months_since"))
        .agg(count("*").alias("active_customers"), *sum_measures("total_payment_value"))
    )
    cohort_window = Window.partitionBy("cohort").orderBy("months_since")
    cohort_size = first("active_customers").over(cohort_window)
    cohorts = cohort_activity.select(
        month_label(col("cohort")).alias("cohort_month"),
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention_rate"),
        "total_payment_value",
        mean_amount(
            F.sum("total_payment_value").over(cohort_window), cohort_size
        ).alias("cumulative_value_per_customer"),
    )
    return cast_decimals_to_double(cohorts)


def customer_rfm_scores(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Score each person from 1 to 5 on recency, frequency and monetary value, by the share of persons ranked lower.

    A score is 1 plus the number of quintile boundaries the person exceeds, which avoids a global sort.
    """
    raw = open_lake(spark, lake_dir)
    accounts = aggregate_account_spend(
        raw,
        orders=get_timestamped_orders(raw["orders"]),
        carry=[_last_purchase("order_purchase_date")],
    )
    by_person = accounts.filter(non_empty(PERSON_KEY)).groupBy(PERSON_KEY)
    persons = materialize(
        by_person.agg(
            _last_purchase(), *sum_measures("total_orders", "total_payment_value")
        )
    )
    measures = {
        "recency_score": unix_date("last_purchase_date"),
        "frequency_score": col("total_orders"),
        "monetary_score": col("total_payment_value"),
    }
    quintile_tasks = [
        partial(percentile_band, persons, measure, _QUINTILES)
        for measure in measures.values()
    ]
    scores = [
        band.alias(name)
        for name, band in zip(measures, run_concurrently(spark, quintile_tasks))
    ]
    recency = _days_since_purchase(persons).alias("recency_days")
    return cast_decimals_to_double(
        persons.select(
            PERSON_KEY, recency, "total_orders", "total_payment_value", *scores
        )
    )


def revenue_concentration(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return payment value and its cumulative share for each 1% bucket of persons, highest spend first.

    Persons with equal totals are interchangeable, so each distinct total is allocated across the buckets it spans.
    """
    ranked = rank_values(
        aggregate_person_spend(open_lake(spark, lake_dir)), "total_payment_value"
    )
    value = col("total_payment_value")
    person_count = col("group_rows")
    bucket = col("group")
    end_rank = person_count - col("below")
    start_rank = end_rank - col("ties")

    def get_bucket_start(bucket_index: Column) -> Column:
        return integer_divide(bucket_index * person_count + 99, 100)

    spanned_buckets = sequence(
        integer_divide(100 * start_rank, person_count),
        integer_divide(100 * (end_rank - 1), person_count),
    )
    overlap_count = least(end_rank, get_bucket_start(bucket + 1)) - greatest(
        start_rank, get_bucket_start(bucket)
    )
    buckets = (
        ranked.withColumn("group", explode(spanned_buckets))
        .filter(overlap_count > 0)
        .groupBy((bucket + 1).cast("int").alias("top_percent"))
        .agg(
            F.sum(overlap_count).alias("total_customers"),
            F.sum(value * overlap_count).alias("total_payment_value"),
            F.min(value).alias("min_total"),
        )
    )
    # These unpartitioned windows hold at most 100 rows.
    share = safe_divide(
        F.sum(value).over(Window.orderBy("top_percent")),
        F.sum(value).over(Window.partitionBy()),
    )
    return cast_decimals_to_double(buckets.withColumn("cumulative_share", share))


def retention_targets_per_state(
    spark: SparkSession, lake_dir: str, lapse_days: int = 180, per_state: int = 100
) -> DataFrame:
    """Return each state's top high-value customers by spend among those inactive for more than ``lapse_days``."""
    raw = open_lake(spark, lake_dir)
    extra_aggs = [_last_purchase("order_purchase_date")]
    accounts = materialize(
        aggregate_account_spend_by_type(
            raw, get_orders_with_dates(raw["orders"]), extra_aggs
        )
    )
    persons = (
        accounts.groupBy(PERSON_KEY)
        .agg(_last_purchase())
        .withColumn("days_inactive", _days_since_purchase(accounts))
    )
    high_value_customers = segment_addresses(build_address_profiles(accounts)).filter(
        is_high_value() & non_empty("customer_state")
    )
    lapsed = high_value_customers.join(
        persons.filter(col("days_inactive") > lapse_days), PERSON_KEY
    )
    order_by = [desc("total_payment_value"), PERSON_KEY, "customer_city"]
    targets = top_n_per_group(
        lapsed, "customer_state", order_by, per_state, "state_rank"
    ).select(
        "customer_state",
        "state_rank",
        PERSON_KEY,
        "customer_city",
        "total_payment_value",
        "preferred_payment_type",
        "last_purchase_date",
        "days_inactive",
    )
    return cast_decimals_to_double(targets)
