"""Incremental refresh of the month-partitioned payment mart with new and late-arriving rows."""

from __future__ import annotations

import datetime
import logging
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, struct, xxhash64

from tenderlake.errors import MissingInputError
from tenderlake.functions.labels import UNKNOWN, high_value_flag
from tenderlake.functions.money import (
    cast_decimals_to_double,
    to_decimal_amount,
    sum_measures,
    total,
)
from tenderlake.functions.periods import month_of, utc_date
from tenderlake.functions.values import non_empty, read_time, text
from tenderlake.marts.cleaning import typed_customers
from tenderlake.marts.customers import ADDRESS_KEYS
from tenderlake.marts.payments import (
    build_order_payment_rows,
    build_payment_details,
    payment_threshold,
)
from tenderlake.marts.schemas import ORDER_PAYMENTS
from tenderlake.operators.joins import union_all
from tenderlake.session import run_concurrently
from tenderlake.sinks.incremental import PartitionedTable
from tenderlake.sinks.scratch import materialize, new_run_folder
from tenderlake.sources.lake import RawTables, open_lake
from tenderlake.sources.manifest import MART_INPUT_COLUMNS

log = logging.getLogger(__name__)

_MONTH = "order_purchase_month"
_FLAG = "high_value_order_flag"
_ORDER_KEYED_TABLES = ("order_payments", "orders", "order_items")


def _build_mart_rows(raw: RawTables, threshold: Decimal) -> DataFrame:
    return ORDER_PAYMENTS.conform(
        build_order_payment_rows(build_payment_details(raw), threshold)
    )


class _LoadIndex:
    """Index from order and account ids to the load dates that contain their orders.

    Ids are hashed; a collision only causes an unnecessary read.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def record(self, raw: RawTables, mode: str) -> None:
        """Write the ids in ``raw`` to the index. Duplicate entries are harmless."""
        sources = [
            *((table, "order_id") for table in _ORDER_KEYED_TABLES),
            ("orders", "customer_id"),
        ]
        index_df = union_all(
            raw[table].select(self._hashed(key), "load_date") for table, key in sources
        )
        index_df.distinct().write.parquet(self._path, mode=mode)

    def pruned(
        self, raw: RawTables, ids_df: DataFrame, since: datetime.date
    ) -> RawTables:
        """Prune the loads before ``since`` that contain none of the ids in the single-column ``ids_df``."""
        index_df = self._spark.read.schema("id bigint, load_date date").parquet(
            self._path
        )
        load_dates_df = (
            index_df.join(
                ids_df.select(self._hashed(*ids_df.columns)), "id", "left_semi"
            )
            .select("load_date")
            .distinct()
        )
        return raw.loaded_on(
            [load_date for [load_date] in load_dates_df.collect()], or_since=since
        )

    @staticmethod
    def _hashed(key: str) -> Column:
        return xxhash64(lit(key), text(key)).alias("id")


def _find_updated_accounts(raw: RawTables, since: datetime.date) -> DataFrame:
    """Return the accounts whose highest-precedence record was first loaded on or after ``since``."""
    effective_date = F.min(struct(*map(text, ADDRESS_KEYS), "load_date"))[
        "load_date"
    ].alias("decided_on")
    candidate_ids_df = materialize(
        raw.loaded_since(since)["customers"].select(text("customer_id")).distinct()
    )
    customers_df = (
        raw["customers"]
        .withColumn("customer_id", text("customer_id"))
        .join(candidate_ids_df, "customer_id", "left_semi")
    )
    return (
        customers_df.groupBy("customer_id")
        .agg(effective_date)
        .filter(col("decided_on") >= since)
        .select("customer_id")
    )


def _filter_lake_by_orders(raw: RawTables, order_ids_df: DataFrame) -> RawTables:
    """Filter the lake's payments, orders, items and accounts to those of the given orders.

    The join keys are materialized and distinct, so Spark broadcasts them if they are small enough and otherwise
    splits skewed partitions.
    """

    def filter_table(table: str) -> DataFrame:
        return materialize(
            raw[table]
            .select(*MART_INPUT_COLUMNS[table])
            .join(order_ids_df, "order_id", "left_semi")
        )

    filtered_dfs = run_concurrently(
        order_ids_df.sparkSession,
        [partial(filter_table, table) for table in _ORDER_KEYED_TABLES],
    )
    tables = dict(zip(_ORDER_KEYED_TABLES, filtered_dfs))
    account_ids_df = materialize(
        tables["orders"].select(text("customer_id")).distinct()
    )
    customers_df = typed_customers(raw["customers"]).join(
        account_ids_df, "customer_id", "left_semi"
    )
    return raw.replacing(customers=customers_df, **tables)


def _diff_by_month(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two DataFrames as multisets and return each month that differs, with its count of unmatched old rows."""
    signed_df = old_df.withColumn("copies", lit(1)).unionByName(
        new_df.withColumn("copies", lit(-1))
    )
    unmatched_df = (
        signed_df.groupBy(*ORDER_PAYMENTS.columns)
        .agg(F.sum("copies").alias("surplus"))
        .filter("surplus != 0")
    )
    return unmatched_df.groupBy(_MONTH).agg(
        total("surplus", where=col("surplus") > 0).alias("rows_replaced")
    )


class MonthlyPaymentMart:
    """Payment mart stored in a directory and partitioned by purchase month."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._table = PartitionedTable(
            spark, f"{base_dir}/{ORDER_PAYMENTS.name}", ORDER_PAYMENTS.ddl, _MONTH
        )
        self._index = _LoadIndex(spark, f"{base_dir}/load_index")

    def read(self) -> DataFrame:
        """Return the stored rows."""
        return self._table.read()

    def initialise(self, raw: RawTables) -> None:
        """Run the initial load from all rows in the lake, overwriting any existing mart contents."""
        self._index.record(raw, "overwrite")
        self._table.overwrite(_build_mart_rows(raw, payment_threshold(raw).value))

    def update(self, raw: RawTables, since: datetime.date) -> DataFrame:
        """Apply the rows loaded on or after ``since`` and return ``rows_replaced`` for each month that changed.

        Only affected orders are rejoined, from the loads that contain them, and only their candidate month
        partitions are shuffled. All other rows just have their flag checked against the new threshold. Unchanged
        partitions are not rewritten, so replaying the same rows leaves the mart's files untouched.
        """
        if not self._table.exists():
            raise MissingInputError(
                f"There is no first state of {ORDER_PAYMENTS.name} to update"
            )
        threshold = payment_threshold(raw).value
        if in_doubt_months := self._table.in_doubt():
            log.warning(
                "Restoring %s from the raw lake after a stopped update",
                ", ".join(in_doubt_months),
            )
            self._table.replace_partitions(
                in_doubt_months, self._table.clustered(_build_mart_rows(raw, threshold))
            )

        self._index.record(raw.loaded_since(since), "append")
        affected_ids_df = materialize(self._affected_orders(raw, since))
        affected_raw = _filter_lake_by_orders(
            self._index.pruned(raw, affected_ids_df, since).replacing(
                customers=raw["customers"]
            ),
            affected_ids_df,
        )
        rebuilt_df = materialize(_build_mart_rows(affected_raw, threshold))
        stored_df = self._marked(affected_ids_df, affected_raw["orders"])

        new_flag = high_value_flag(float(threshold))
        unaffected_df = stored_df.filter(isnull("affected")).drop("affected")
        flag_changes_df = unaffected_df.filter(col(_FLAG) != new_flag).select(
            _MONTH, lit(1).alias("rows_replaced")
        )
        diff_df = _diff_by_month(
            stored_df.filter("affected").drop("affected"), rebuilt_df
        )
        changes_df = materialize(
            diff_df.union(flag_changes_df)
            .groupBy(_MONTH)
            .agg(*sum_measures("rows_replaced"))
        )
        if changed_months := self._table.partitions_of(changes_df):
            updated_df = unaffected_df.withColumn(_FLAG, new_flag).unionByName(
                self._table.clustered(rebuilt_df)
            )
            self._table.replace_partitions(changed_months, updated_df)
        log.info(
            "Rewrote %d month(s) of %s: %s",
            len(changed_months),
            ORDER_PAYMENTS.name,
            ", ".join(changed_months),
        )
        return changes_df

    def _affected_orders(self, raw: RawTables, since: datetime.date) -> DataFrame:
        """Return the ids of orders that appear in the new loads or whose account got a new person or address."""
        updated_accounts_df = materialize(_find_updated_accounts(raw, since))
        incremental_raw = raw.loaded_since(since)
        orders_df = self._index.pruned(raw, updated_accounts_df, since)[
            "orders"
        ].select("order_id", text("customer_id"))
        source_dfs = [
            orders_df.join(updated_accounts_df, "customer_id", "left_semi"),
            *(incremental_raw[table] for table in _ORDER_KEYED_TABLES),
        ]
        return union_all(
            df.filter(non_empty("order_id")).select(text("order_id"))
            for df in source_dfs
        ).distinct()

    def _marked(self, order_ids_df: DataFrame, raw_orders_df: DataFrame) -> DataFrame:
        """Return all stored rows, with ``affected`` set to true for the given orders.

        These orders can only be in their exported purchase months or the unknown month, so only those partitions
        are joined.
        """
        months_df = raw_orders_df.select(
            month_of(utc_date(read_time("order_purchase_timestamp"))).alias(_MONTH)
        )
        stored_df = self.read()
        is_candidate_month = col(_MONTH).isin(
            [*self._table.partitions_of(months_df), UNKNOWN]
        )
        marked_df = stored_df.filter(is_candidate_month).join(
            order_ids_df.withColumn("affected", lit(True)), "order_id", "left"
        )
        return union_all(
            [
                materialize(self._table.clustered(marked_df)),
                stored_df.filter(~is_candidate_month),
            ]
        )


def order_mart_incremental_refresh(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str | None = None,
    since: datetime.date = datetime.date(2025, 12, 1),
) -> DataFrame:
    """Build the payment mart as of ``since``, apply later loads and return before and after metrics per month."""
    raw = open_lake(spark, lake_dir)
    mart = MonthlyPaymentMart(
        spark, output_dir or new_run_folder(spark, "payment_updates")
    )
    row_count = count("*")
    total_value = F.sum(to_decimal_amount("payment_value"))

    mart.initialise(raw.loaded_before(since))
    before_df = materialize(
        mart.read()
        .groupBy(_MONTH)
        .agg(row_count.alias("rows_before"), total_value.alias("value_before"))
    )
    changes_df = mart.update(raw, since)
    after_df = (
        mart.read()
        .groupBy(_MONTH)
        .agg(
            row_count.alias("rows_after"),
            total_value.alias("value_after"),
            F.sum(_FLAG).alias("high_value_after"),
        )
    )

    metrics_df = union_all([before_df, after_df, changes_df])
    return cast_decimals_to_double(
        metrics_df.groupBy(_MONTH).agg(
            *(total(column).alias(column) for column in metrics_df.columns[1:])
        )
    )
