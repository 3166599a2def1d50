"""Base class and input schemas for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tenderlake.session import get_partition_count, session_options
from tenderlake.sinks.folders import replace_folder

# Input schemas by source: raw string columns plus the load date, or one row per delivered file.
STREAM_SCHEMAS = {
    "order_payments": (
        "order_id string, payment_sequential string, payment_type string, payment_installments string, "
        "payment_value string, load_date date"
    ),
    "orders": (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, load_date date"
    ),
    "customers": (
        "customer_id string, customer_unique_id string, customer_city string, customer_state string, load_date date"
    ),
    "csv_drops": "drop_id bigint, file_name string, content binary",
}

# A row is late if it is loaded more than this many days after its event date.
GRACE_DAYS = 7


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and tables in one directory and resumes from it on restart.

    The job reads new Parquet files from an inbox directory with one subdirectory for each of its ``sources``. Spark
    may replay the last micro-batch after a restart, so :meth:`apply` must be idempotent.
    """

    sources: tuple[str, ...] = ("order_payments",)
    output_mode = "append"
    # A backlog is processed in micro-batches of about this size, oldest files first.
    batch_bytes = 64 * 1024**3

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming transformation from one input stream per source."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the stored tables with one micro-batch of :meth:`prepare`'s output."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's stored output."""

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writers for the job's streaming queries, keyed by name."""
        return {
            "main": self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.apply)
        }

    def start(
        self, inbox_dir: str, at_once: bool = False, **trigger: str | bool
    ) -> list[StreamingQuery]:
        """Start the job in the background with a Spark trigger such as ``processingTime="1 minute"``.

        ``at_once`` processes all pending files in one micro-batch, for callers that control the input size themselves.
        """
        read_options = {"recursiveFileLookup": True} | (
            {} if at_once else {"maxBytesPerTrigger": self.batch_bytes}
        )
        streams = [
            self.spark.readStream.schema(STREAM_SCHEMAS[name])
            .options(**read_options)
            .parquet(f"{inbox_dir}/{name}")
            for name in self.sources
        ]
        spark_conf = {
            # The number of state store partitions is fixed permanently when a query first starts.
            "spark.sql.shuffle.partitions": str(get_partition_count(self.spark)),
            # No output waits on the watermark, so state eviction can be left to the next micro-batch with data.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
        with session_options(self.spark, spark_conf):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.folder}/checkpoints/{name}"
                )
                for name, writer in self.writers(*streams).items()
            ]

    def run(
        self, inbox_dir: str, trigger_interval: str | None = None, at_once: bool = False
    ) -> None:
        """Process all new files and stop, or run continuously given a ``trigger_interval`` such as ``"1 minute"``."""
        queries = self.start(
            inbox_dir,
            at_once,
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            ),
        )
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def work_table(self, name: str, df: DataFrame) -> DataFrame:
        """Materialize a DataFrame for reuse within a micro-batch, in a directory that the next batch overwrites."""
        return replace_folder(df, f"{self.folder}/work/{name}")
