"""A recovery drill that verifies, on real data, that an interrupted refresh recovers when it is restarted."""

from __future__ import annotations

import datetime
import logging
import threading

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from tenderlake.errors import RefreshFailedError
from tenderlake.functions.money import cast_decimals_to_double
from tenderlake.marts.schemas import Mart
from tenderlake.plans.refresh import open_warehouse, rebuild, validate
from tenderlake.settings import Settings
from tenderlake.sinks.warehouse import LoadReport, Warehouse
from tenderlake.sources.lake import open_lake

log = logging.getLogger(__name__)

DRILL_DATABASE = "analytics_drill"


class _FailingWarehouse(Warehouse):
    """A warehouse that simulates an outage after ``max_loads`` table loads."""

    def __init__(self, spark: SparkSession, settings: Settings, max_loads: int):
        super().__init__(spark, settings.database, settings.warehouse_dir)
        self._loads_left = threading.Semaphore(max_loads)

    def load(self, mart: Mart, df: DataFrame, *measures: Column) -> LoadReport:
        if not self._loads_left.acquire(blocking=False):
            raise InterruptedError("stopped by the recovery drill")
        return super().load(mart, df, *measures)


def refresh_restart_after_stop(
    spark: SparkSession,
    lake_dir: str,
    earlier_state: datetime.date = datetime.date(2025, 1, 1),
    stop_after: int = 2,
) -> DataFrame:
    """Load the lake as of ``earlier_state``, interrupt a refresh after ``stop_after`` tables, then restart it.

    Returns each table's row count before the refresh, and its row count and total value after the restart. The drill
    uses its own database and directories and never touches the live warehouse.
    """
    settings = Settings(database=DRILL_DATABASE).with_default_folders(spark)
    raw = open_lake(spark, lake_dir)
    warehouse = open_warehouse(spark, settings)

    rebuild(raw.loaded_before(earlier_state), warehouse, settings)
    before_df = validate(warehouse).select(
        "table_name", col("row_count").alias("rows_before")
    )
    try:
        rebuild(raw, _FailingWarehouse(spark, settings, stop_after), settings)
    except RefreshFailedError as error:
        if not isinstance(error.__cause__, InterruptedError):
            raise
        log.error("%s", error)
    rebuild(raw, warehouse, settings)
    after_df = validate(warehouse, with_value=True).select(
        "table_name",
        col("row_count").alias("rows_after"),
        col("value").alias("value_after"),
    )
    return cast_decimals_to_double(before_df.join(after_df, "table_name"))
