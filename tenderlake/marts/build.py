"""Build and write all four marts in one run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tenderlake.errors import MissingInputError
from tenderlake.marts.customers import (
    build_customer_rows,
    build_profiles_from_payments,
    segment_addresses,
)
from tenderlake.marts.payments import (
    build_details_and_threshold,
    build_order_payment_rows,
    build_payment_method_rows,
)
from tenderlake.marts.places import aggregate_by_location, apply_address_weights
from tenderlake.marts.schemas import (
    CUSTOMER_VALUE,
    GEO_PAYMENTS,
    MARTS,
    ORDER_PAYMENTS,
    PAYMENT_METHODS,
    Mart,
)
from tenderlake.session import run_concurrently
from tenderlake.sinks.folders import write_output
from tenderlake.sinks.scratch import DENSE_CODEC, materialize
from tenderlake.sources.lake import RawTables
from tenderlake.sources.manifest import MART_INPUT_COLUMNS
from tenderlake.sources.storage import StoragePath


def _success_marker(spark: SparkSession, marts_dir: str, mart: Mart) -> StoragePath:
    """Return the path of the mart's ``_SUCCESS`` marker. Spark does not write it on every cluster."""
    return StoragePath(spark, f"{marts_dir}/{mart.name}/_SUCCESS")


def write_marts(
    spark: SparkSession, raw: RawTables, marts_dir: str, method: str = "exact"
) -> None:
    """Build all marts and overwrite their output directories.

    The raw tables are joined once and materialized with exact decimal amounts, and every mart is built from that
    result. The marts also share their thresholds, so they stay consistent even when the thresholds are approximate.
    """
    raw.require(MART_INPUT_COLUMNS)
    joined, threshold = build_details_and_threshold(raw, method)
    payment_details = materialize(
        joined.drop("order_purchase_timestamp"), codec=DENSE_CODEC
    )

    def write_mart(mart: Mart, df: DataFrame) -> None:
        write_output(mart.conform(df), mart.name, marts_dir)
        _success_marker(spark, marts_dir, mart).write_text("")

    def write_concurrently(marts: dict[Mart, DataFrame]) -> None:
        run_concurrently(
            spark, [partial(write_mart, mart, df) for mart, df in marts.items()]
        )

    def write_payment_marts() -> None:
        method_summary = build_payment_method_rows(payment_details, threshold.value)
        write_concurrently(
            {
                ORDER_PAYMENTS: build_order_payment_rows(
                    payment_details, threshold.value
                ),
                PAYMENT_METHODS: method_summary,
            }
        )

    def write_customer_marts() -> None:
        addresses = segment_addresses(
            build_profiles_from_payments(payment_details, threshold.count), method
        )
        write_concurrently(
            {
                CUSTOMER_VALUE: build_customer_rows(addresses),
                GEO_PAYMENTS: aggregate_by_location(apply_address_weights(addresses)),
            }
        )

    run_concurrently(spark, [write_payment_marts, write_customer_marts])


def read_marts(spark: SparkSession, marts_dir: str) -> dict[Mart, DataFrame]:
    """Read all marts, raising ``MissingInputError`` with the names of any that are missing or incomplete."""
    missing_marts = [
        mart.name
        for mart in MARTS
        if not _success_marker(spark, marts_dir, mart).exists()
    ]
    if missing_marts:
        raise MissingInputError(
            f"{marts_dir} has no complete {', '.join(missing_marts)}"
        )
    return {
        mart: spark.read.schema(mart.ddl).parquet(f"{marts_dir}/{mart.name}")
        for mart in MARTS
    }
