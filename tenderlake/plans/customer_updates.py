"""Incremental merge of new loads into the stored customer mart."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from tenderlake.errors import MissingInputError
from tenderlake.functions.money import TOTAL_TYPE, cast_decimals_to_double
from tenderlake.marts.customers import (
    ADDRESS_KEYS,
    build_address_profiles,
    build_customer_rows,
    compute_customer_threshold,
    segment_addresses,
    with_segment,
)
from tenderlake.marts.rollup import PERSON_KEY
from tenderlake.marts.schemas import CUSTOMER_VALUE
from tenderlake.plans.spend_rollups import SpendRollups
from tenderlake.sinks.incremental import KeyedTable
from tenderlake.sinks.scratch import materialize, new_run_folder
from tenderlake.sources.lake import RawTables, open_lake

_SEGMENT = "customer_value_segment"
_METRIC_COLUMNS = (
    "total_payment_value",
    "payments",
    "total_orders",
    "preferred_payment_type",
    "max_installments",
    _SEGMENT,
)
_SCHEMA = (
    f"{PERSON_KEY} string, customer_city string, customer_state string, total_payment_value {TOTAL_TYPE}, payments bigint, "
    f"total_orders bigint, preferred_payment_type string, max_installments int, {_SEGMENT} string, change_type string"
)


def _detect_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the inserted, updated and deleted addresses with their latest metrics."""
    joined_df = old_df.select(
        *ADDRESS_KEYS, struct(*_METRIC_COLUMNS).alias("old")
    ).join(
        new_df.select(*ADDRESS_KEYS, struct(*_METRIC_COLUMNS).alias("new")),
        list(ADDRESS_KEYS),
        "full",
    )
    # The payment count is not published. It only affects the average, and only when the total is non-zero.
    same_average = (col("old.payments") == col("new.payments")) | (
        col("new.total_payment_value") == 0
    )
    is_unchanged = (
        col("old").dropFields("payments") == col("new").dropFields("payments")
    ) & same_average
    change_type = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(~is_unchanged, "update")
    )
    changes_df = joined_df.select(
        *ADDRESS_KEYS,
        coalesce("new", "old").alias("row"),
        change_type.alias("change_type"),
    )
    return changes_df.filter(isnotnull("change_type")).select(
        *ADDRESS_KEYS, "row.*", "change_type"
    )


class MergedCustomerMart:
    """Customer mart stored in a directory and maintained by merges that write only changed rows.

    Each row stores its exact total and payment count, so the threshold and change detection are accurate to the
    cent. It also stores its latest change type, so a delete acts as a tombstone for earlier rows of the same address.
    The mart is written after its source rollups, so an interrupted merge is safe to rerun.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._table = KeyedTable(
            spark, f"{base_dir}/{CUSTOMER_VALUE.name}", _SCHEMA, ADDRESS_KEYS
        )
        self._rollups = SpendRollups(spark, base_dir)

    def read(self) -> DataFrame:
        """Return the current rows in the published schema."""
        return CUSTOMER_VALUE.conform(build_customer_rows(self._stored()))

    def initialise(self, raw: RawTables) -> None:
        """Run the initial load from all rows in the lake, overwriting any existing mart contents."""
        batch_id = self._table.next_compacted_batch()
        self._rollups.initialise(raw, batch_id)
        profiles_df = segment_addresses(
            build_address_profiles(self._rollups.spend_by_type(batch_id))
        )
        self._table.start_over(
            profiles_df.withColumn("change_type", lit("insert")), batch_id
        )

    def update(self, raw: RawTables, since: datetime.date) -> DataFrame:
        """Apply the rows loaded on or after ``since`` and return the mart rows that changed, with ``change_type``.

        Affected persons are recomputed from their account rollups. All other rows change only if the new
        threshold moves them to a different segment.
        """
        if (batch_id := self._table.next_batch()) == 0:
            raise MissingInputError(
                f"There is no first state of {CUSTOMER_VALUE.name} to update"
            )
        stored_df = self._stored()
        affected_persons_df = materialize(self._rollups.update(raw, since, batch_id))
        affected_spend_df = self._rollups.spend_by_type(batch_id).join(
            affected_persons_df, PERSON_KEY, "left_semi"
        )
        recomputed_df = materialize(build_address_profiles(affected_spend_df))
        unaffected_df = stored_df.join(affected_persons_df, PERSON_KEY, "left_anti")
        threshold = compute_customer_threshold(
            unaffected_df.drop(_SEGMENT).unionByName(recomputed_df)
        ).value

        resegmented_df = with_segment(
            unaffected_df.withColumn("previous", col(_SEGMENT)), threshold
        )
        segment_changes_df = resegmented_df.filter(
            col("previous") != col(_SEGMENT)
        ).drop("previous")
        changes_df = _detect_changes(
            stored_df.join(affected_persons_df, PERSON_KEY, "left_semi"),
            with_segment(recomputed_df, threshold),
        )
        changes_df = materialize(
            changes_df.unionByName(
                segment_changes_df.withColumn("change_type", lit("update"))
            )
        )
        self._table.upsert(changes_df, batch_id)
        return cast_decimals_to_double(
            build_customer_rows(changes_df).select(
                *CUSTOMER_VALUE.columns, "change_type"
            )
        )

    def _stored(self) -> DataFrame:
        return self._table.read().filter("change_type != 'delete'").drop("change_type")


def customer_mart_incremental_merge(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str | None = None,
    since: datetime.date = datetime.date(2025, 12, 1),
) -> DataFrame:
    """Build the customer mart as of ``since``, merge later loads and return the inserts, updates and deletes."""
    raw = open_lake(spark, lake_dir)
    mart = MergedCustomerMart(
        spark, output_dir or new_run_folder(spark, "customer_updates")
    )
    mart.initialise(raw.loaded_before(since))
    return mart.update(raw, since)
