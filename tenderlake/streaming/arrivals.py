"""Streaming ingestion of CSV files into the raw lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, when

from tenderlake.functions.money import sum_measures
from tenderlake.operators.joins import union_all
from tenderlake.plans.ingest import log_delivery_status, stage_files
from tenderlake.sinks.folders import replace_folder
from tenderlake.sinks.incremental import BatchTable
from tenderlake.sinks.landing import land_records
from tenderlake.sinks.scratch import new_run_folder
from tenderlake.sources.csv_drops import (
    FILE_KEY,
    delivery_status,
    is_known_file,
    read_drops,
)
from tenderlake.sources.lake import raw_table_path
from tenderlake.sources.manifest import KNOWN_TABLES, REQUIRED_TABLES, export_name
from tenderlake.sources.storage import StoragePath
from tenderlake.streaming.job import STREAM_SCHEMAS, StreamJob
from tenderlake.streaming.replay import replay


class DropLanding(StreamJob):
    """Append incoming files to the raw tables in ``lake_dir``, buffering each drop until it has all required files.

    A file is landed in the batch in which it arrives or in which its drop becomes complete, whichever is later. This
    depends only on the received files, so every file is landed exactly once even if batches are retried.
    """

    sources = ("csv_drops",)
    _LANDED = "drop_id bigint, table_name string, row_count bigint"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lake_dir = f"{folder}/lake"
        self._received = BatchTable(
            spark, f"{folder}/received", STREAM_SCHEMAS["csv_drops"]
        )
        self._landed = BatchTable(spark, f"{folder}/landed_files", self._LANDED)

    def prepare(self, files: DataFrame) -> DataFrame:
        return files

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_files = self._received.append(batch, batch_id)
        ready_files = self.work_table(
            "due", self._due_in(batch_id, new_files.select("drop_id").distinct())
        )
        min_batch_id = ready_files.agg(F.min("batch_id")).first()[0]
        if min_batch_id is None:
            return
        buffered_files = self._received.read().filter(col("batch_id") >= min_batch_id)
        files, records = stage_files(
            buffered_files.join(ready_files, [*FILE_KEY, "batch_id"], "left_semi"),
            f"{self.folder}/work",
        )
        land_records(
            files,
            records,
            lambda table: f"{raw_table_path(self.lake_dir, table)}/batch_id={batch_id}",
        )
        self._landed.append(files, batch_id)

    def _due_in(self, batch_id: int, drop_ids: DataFrame) -> DataFrame:
        """Return the files of the given drops to land in this batch, with the ``batch_id`` in which each arrived."""
        known_files = (
            self._received.read()
            .filter(is_known_file())
            .join(drop_ids, "drop_id", "left_semi")
        )
        arrivals = known_files.groupBy(*FILE_KEY).agg(
            F.min("batch_id").alias("batch_id")
        )
        required_file_batch_id = when(
            col("file_name").isin([export_name(table) for table in REQUIRED_TABLES]),
            col("batch_id"),
        )
        drop_window = Window.partitionBy("drop_id")
        is_complete = count(required_file_batch_id).over(drop_window) == len(
            REQUIRED_TABLES
        )
        landing_batch_id = when(
            is_complete,
            greatest("batch_id", F.max(required_file_batch_id).over(drop_window)),
        )
        return arrivals.withColumn("due_in", landing_batch_id).filter(
            col("due_in") == batch_id
        )

    def report(self) -> DataFrame:
        """Write and log each drop's current delivery status, and return the drops that are still incomplete."""
        status = replace_folder(
            delivery_status(self._received.read()), f"{self.lake_dir}/delivery_report"
        )
        log_delivery_status(status)
        return status.filter(~col("accepted")).select("drop_id", "missing_required")

    def read(self) -> DataFrame:
        """Return the number of landed files and stored rows for each table."""
        counts = [
            self._landed.read().select(
                "table_name", lit(1).alias("files_landed"), lit(0).alias("row_count")
            )
        ]
        for table in KNOWN_TABLES:
            path = raw_table_path(self.lake_dir, table)
            if StoragePath(self.spark, path).exists():
                table_df = self.spark.read.schema("batch_id bigint").parquet(path)
                counts.append(
                    table_df.agg(
                        lit(table).alias("table_name"), count("*").alias("row_count")
                    )
                )
        return (
            union_all(counts)
            .groupBy("table_name")
            .agg(*sum_measures("files_landed", "row_count"))
        )


def stream_ingest_csv_drops(
    spark: SparkSession, drops_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the delivered files into the raw lake in arbitrary order and return file and row counts per table."""
    job = DropLanding(spark, output_dir or new_run_folder(spark, "drop_landing"))
    replay(job, read_drops(spark, drops_dir), scatter_by=FILE_KEY)
    job.report()
    return job.read()
