"""Person and address history per account, as a slowly changing dimension (SCD Type 2) with one row per version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, last, lead, lit, struct, when

from tenderlake.functions.money import cast_decimals_to_double, sum_measures, total
from tenderlake.functions.values import non_empty
from tenderlake.marts.cleaning import (
    get_booked_payments,
    get_timestamped_orders,
    typed_customers,
)
from tenderlake.marts.rollup import PERSON_KEY, aggregate_order_spend
from tenderlake.operators.joins import union_all
from tenderlake.sinks.folders import write_output
from tenderlake.sources.lake import RawTables, open_lake

_MEASURES = ("payments", "total_payment_value")


def _build_account_timeline(raw: RawTables) -> DataFrame:
    """Return one row per account and ``day`` with the ``record`` loaded that day, if any, and its order spend."""
    record = struct(PERSON_KEY, "customer_city", "customer_state").alias("record")
    customers = typed_customers(raw["customers"], "load_date")
    load_events = customers.select("customer_id", col("load_date").alias("day"), record)
    order_spend = aggregate_order_spend(
        get_booked_payments(raw["order_payments"])
    ).join(get_timestamped_orders(raw["orders"]), "order_id")
    purchase_events = order_spend.select(
        "customer_id", col("order_purchase_date").alias("day"), *_MEASURES
    )
    events = union_all([load_events, purchase_events]).filter(non_empty("customer_id"))
    return events.groupBy("customer_id", "day").agg(
        F.min("record").alias("record"), *sum_measures(*_MEASURES)
    )


def build_address_versions(raw: RawTables) -> DataFrame:
    """Build the versions of each exported account, with payment totals for orders placed while each was valid.

    Load and purchase events share one timeline, where a running count of changes gives the version number and avoids
    a range join. Each account has at most one row per calendar day, however many orders or exports it has.
    """
    account_window = Window.partitionBy("customer_id").orderBy("day")
    record = col("record")
    previous_record = last(record, ignorenulls=True).over(
        account_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = (
        _build_account_timeline(raw)
        .withColumn(
            "changed_on",
            when(record.isNotNull() & ~record.eqNullSafe(previous_record), col("day")),
        )
        .withColumn(
            "version",
            greatest(count("changed_on").over(account_window), lit(1)).cast("int"),
        )
        .groupBy("customer_id", "version")
        .agg(
            F.min(record).alias("record"),
            F.min("changed_on").alias("valid_from"),
            *(total(measure).alias(measure) for measure in _MEASURES),
        )
        .filter(record.isNotNull())
    )
    valid_to = (
        lead("valid_from")
        .over(Window.partitionBy("customer_id").orderBy("version"))
        .alias("valid_to")
    )
    return versions.select(
        "customer_id", "version", "record.*", "valid_from", valid_to, *_MEASURES
    )


def customer_address_history(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write each account's person and address history, with payment totals per version.

    Rows loaded on the same day are deduplicated by keeping the smallest. Any change starts a new version, including
    a return to earlier values. ``valid_to`` is exclusive, and null for the current version. Orders placed before the
    account's first load are attributed to version 1; orders without a valid purchase timestamp are excluded.
    """
    return write_output(
        cast_decimals_to_double(build_address_versions(open_lake(spark, lake_dir))),
        "customer_address_history",
        output_dir,
    )
