"""The full refresh: land the deliveries, build the four marts, reload the warehouse and validate it."""

from __future__ import annotations

import hashlib
import logging
import time
from collections.abc import Callable, Mapping
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tenderlake.errors import RefreshFailedError
from tenderlake.functions.labels import is_high_value
from tenderlake.functions.money import (
    TOTAL_TYPE,
    cast_decimals_to_double,
    to_decimal_amount,
    total,
)
from tenderlake.marts.build import read_marts, write_marts
from tenderlake.marts.schemas import (
    CUSTOMER_VALUE,
    GEO_PAYMENTS,
    ORDER_PAYMENTS,
    PAYMENT_METHODS,
    Mart,
)
from tenderlake.operators.joins import union_all
from tenderlake.plans.ingest import land_drops, land_folder
from tenderlake.session import run_concurrently, create_small_df
from tenderlake.settings import Settings, resolve_settings
from tenderlake.sinks.jdbc import mirror_table
from tenderlake.sinks.warehouse import LoadReport, Warehouse
from tenderlake.sources.csv_drops import read_drops
from tenderlake.sources.lake import RawTables, open_lake
from tenderlake.sources.manifest import MART_INPUT_COLUMNS
from tenderlake.sources.storage import StoragePath

log = logging.getLogger(__name__)

Result = TypeVar("Result")
StoredMarts = Mapping[Mart, DataFrame]
LoadReports = Mapping[Mart, LoadReport]


def open_warehouse(spark: SparkSession, settings: Settings) -> Warehouse:
    """Return the warehouse configured in ``settings``."""
    return Warehouse(spark, settings.database, settings.warehouse_dir)


def _summary_measures(mart: Mart) -> list[Column]:
    """Return aggregate expressions for a mart's row count, total payment value and high-value count."""
    high_value_columns = {
        ORDER_PAYMENTS: "high_value_order_flag",
        CUSTOMER_VALUE: is_high_value().cast("int"),
        PAYMENT_METHODS: "high_value_order_count",
        GEO_PAYMENTS: "high_value_customer_count",
    }
    return [
        count("*").alias("row_count"),
        total(to_decimal_amount(mart.value_column)).alias("total_payment_value"),
        total(high_value_columns[mart]).alias("high_value_count"),
    ]


def load_warehouse(
    warehouse: Warehouse,
    marts: StoredMarts,
    run_id: str | None = None,
    for_summary: bool = False,
) -> LoadReports:
    """Create any missing warehouse objects and reload every table. A table whose load fails keeps its previous rows.

    A restart with the same ``run_id`` skips tables that still hold the data that run loaded from the same files.
    Returns a report for each load performed. With ``for_summary``, reports include the metrics for :func:`summarise`.
    """
    warehouse.create()
    reloaded_marts, load_reports = [], {}

    def load_mart(mart: Mart) -> None:
        fingerprint = hashlib.sha256(
            repr((run_id, sorted(marts[mart].inputFiles()))).encode()
        ).hexdigest()
        if run_id and warehouse.holds(mart, fingerprint):
            log.info("Run %s has already loaded %s", run_id, mart.name)
        else:
            measures = _summary_measures(mart) if for_summary else []
            load_reports[mart] = warehouse.load(mart, marts[mart], *measures)
            warehouse.note_source(mart, fingerprint)
        reloaded_marts.append(mart)

    try:
        run_concurrently(warehouse.spark, [partial(load_mart, mart) for mart in marts])
    except Exception as error:
        stale_tables = ", ".join(
            mart.name for mart in marts if mart not in reloaded_marts
        )
        raise RefreshFailedError(
            f"Refresh failed without reloading {stale_tables}: {error}"
        ) from error
    return load_reports


def _awaiting_load(spark: SparkSession, settings: Settings) -> StoragePath:
    """Return the marker file holding the id of the run, if any, that has written all marts but not yet loaded them."""
    return StoragePath(spark, settings.marts_dir) / "_awaiting_load"


def rebuild(
    raw: RawTables, warehouse: Warehouse, settings: Settings, for_summary: bool = False
) -> tuple[StoredMarts, LoadReports]:
    """Write the marts, reload the warehouse from them and mirror it to an external database if one is configured.

    Safe to rerun after an interruption at any point. A rerun with the same ``run_id`` reuses the marts if all four
    were written, which avoids recomputing the joins, and loads only the tables that are still stale.
    """
    spark = warehouse.spark
    pending_load_marker = _awaiting_load(spark, settings)
    if pending_load_marker.read_text() == settings.run_id:
        log.info(
            "Run %s goes on with the marts that it has already written", settings.run_id
        )
    else:
        log.info("Run %s writes the marts", settings.run_id)
        pending_load_marker.write_text("")
        write_marts(spark, raw, settings.marts_dir, settings.threshold_method)
        pending_load_marker.write_text(settings.run_id)
    marts = read_marts(spark, settings.marts_dir)
    load_reports = load_warehouse(warehouse, marts, settings.run_id, for_summary)
    if settings.jdbc_url:
        for mart in marts:
            mirror_table(warehouse.table(mart), settings, mart.name)
    pending_load_marker.write_text("")
    return marts, load_reports


def validate(warehouse: Warehouse, with_value: bool = False) -> DataFrame:
    """Log and return each table's row count. An empty table logs a warning; a missing table raises an error.

    ``with_value`` adds each table's payment ``value``, summed in the same pass.
    """
    counts_df = warehouse.row_counts(with_value)
    counts = counts_df.collect()
    for table, row_count, has_rows, *_ in counts:
        log.log(
            logging.INFO if has_rows else logging.WARNING,
            "%s.%s holds %d rows",
            warehouse.database,
            table,
            row_count,
        )
    return create_small_df(
        warehouse.spark,
        counts,
        ", ".join(f"{column} {dtype}" for column, dtype in counts_df.dtypes),
    )


def summarise(
    marts: StoredMarts,
    validation_df: DataFrame,
    load_reports: LoadReports | None = None,
) -> DataFrame:
    """Return each stored mart's row count, total value and high-value count, with its warehouse table's row count.

    A mart is reread only if ``load_reports`` has no metrics for it, for example when a restart skipped its load.
    """
    schema = f"table_name string, row_count bigint, total_payment_value {TOTAL_TYPE}, high_value_count bigint"
    metrics_by_mart = {
        mart: report.figures for mart, report in (load_reports or {}).items()
    }

    def get_mart_metrics(mart: Mart) -> DataFrame:
        if metrics := metrics_by_mart.get(mart):
            row = (
                mart.name,
                metrics["row_count"],
                metrics["total_payment_value"],
                metrics["high_value_count"],
            )
            return create_small_df(validation_df.sparkSession, [row], schema)
        return marts[mart].agg(
            lit(mart.name).alias("table_name"), *_summary_measures(mart)
        )

    metrics_df = union_all(map(get_mart_metrics, marts))
    summary_df = metrics_df.join(
        validation_df.withColumnRenamed("row_count", "loaded_rows"), "table_name"
    )
    columns = [
        "table_name",
        "row_count",
        "loaded_rows",
        "total_payment_value",
        "high_value_count",
        "has_rows",
    ]
    return cast_decimals_to_double(summary_df.select(*columns))


def run_stage(name: str, stage: Callable[[], Result], retry_delay: float) -> Result:
    """Run a stage, retrying once after a delay if it fails. Stages overwrite their output, so a retry is safe."""
    log.info("Starting stage %s", name)
    try:
        return stage()
    except Exception:
        log.exception("Stage %s failed and is retried in %g seconds", name, retry_delay)
    time.sleep(retry_delay)
    return stage()


def _run_refresh(
    spark: SparkSession, settings: Settings, ingest: Callable[[], object]
) -> DataFrame:
    warehouse = open_warehouse(spark, settings)
    retry_delay = settings.retry_delay
    if _awaiting_load(spark, settings).read_text() != settings.run_id:
        run_stage("ingest", ingest, retry_delay)
    marts, load_reports = run_stage(
        "build",
        lambda: rebuild(
            open_lake(spark, settings.lake_dir), warehouse, settings, for_summary=True
        ),
        retry_delay,
    )
    return summarise(
        marts,
        run_stage("validate", lambda: validate(warehouse), retry_delay),
        load_reports,
    )


def refresh_from_folder(
    spark: SparkSession, settings: Settings | None = None
) -> DataFrame:
    """Run ingest, build and validate on the CSV files in ``settings.input_dir``, and summarise each mart."""
    settings = resolve_settings(spark, settings).require("input_dir")
    return _run_refresh(
        spark,
        settings,
        lambda: land_folder(spark, settings.input_dir, settings.lake_dir),
    )


def finance_full_refresh(
    spark: SparkSession, drops_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Run ingest, build and validate on all complete drops together, and summarise each mart."""
    settings = resolve_settings(spark, settings)

    def ingest() -> None:
        land_drops(
            read_drops(spark, drops_dir), settings.lake_dir, at_least=MART_INPUT_COLUMNS
        )

    return _run_refresh(spark, settings, ingest)


def _rebuild_from_lake(
    spark: SparkSession,
    lake_dir: str,
    settings: Settings | None,
    for_summary: bool = False,
) -> tuple[StoredMarts, LoadReports, Warehouse]:
    settings = resolve_settings(spark, settings)
    warehouse = open_warehouse(spark, settings)
    marts, load_reports = rebuild(
        open_lake(spark, lake_dir), warehouse, settings, for_summary
    )
    return marts, load_reports, warehouse


def build_finance_marts(
    spark: SparkSession, lake_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Build and write the four marts from the raw lake, load the warehouse and summarise each mart."""
    marts, load_reports, warehouse = _rebuild_from_lake(
        spark, lake_dir, settings, for_summary=True
    )
    return summarise(marts, validate(warehouse), load_reports).drop("has_rows")


def warehouse_full_reload(
    spark: SparkSession, lake_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Overwrite all four warehouse tables with rebuilt marts and return the payment table."""
    *_, warehouse = _rebuild_from_lake(spark, lake_dir, settings)
    return warehouse.table(ORDER_PAYMENTS)


def validate_warehouse_tables(
    spark: SparkSession, lake_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Load the warehouse, then return each table's row count and whether it is non-empty.

    Use :func:`validate` to check an existing warehouse without loading it.
    """
    *_, warehouse = _rebuild_from_lake(spark, lake_dir, settings)
    return validate(warehouse)
