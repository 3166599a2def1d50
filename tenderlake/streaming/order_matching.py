"""Join streaming payments to the orders in a lake that is still receiving new data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from tenderlake.sinks.folders import replace_folder
from tenderlake.sinks.scratch import materialize_bucketed, new_transient_folder
from tenderlake.sources.lake import RawTables, get_landing_version, open_lake
from tenderlake.sources.storage import StoragePath

_RETRY_MARKER = "_retried_"


class OrderMatcher:
    """Join each micro-batch to a snapshot of the orders, buffering unmatched payments until their order arrives.

    The snapshot is refreshed in a process's first batch, and in the first batch after orders or customers are landed.
    Pending payments can only match after a refresh, so only those batches retry them, carrying forward any that are
    still unmatched. A matched payment is not updated if its order changes later.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        lake_dir: str,
        build_orders: Callable[[RawTables], DataFrame],
    ):
        self._spark = spark
        self._lake_dir = lake_dir
        self._orders_of = build_orders
        self._waiting = StoragePath(spark, f"{folder}/waiting_payments")
        self._scratch = new_transient_folder(spark)
        self._orders: DataFrame | None = None
        self._landing: list[int] | None = None
        self._renewed_in: int | None = None

    def match(self, payments: DataFrame, batch_id: int) -> DataFrame:
        """Return the payments matched to an order in this batch. Idempotent; expects few rows per ``order_id``."""
        self._renew_orders(batch_id)
        should_retry = self._renewed_in == batch_id
        if should_retry and batch_id:
            payments = payments.unionByName(
                self._spark.read.schema(payments.schema).parquet(
                    *self._folders_before(batch_id)
                )
            )
        # Use the batch as the hash join's build side, so the bucketed orders are neither shuffled nor sorted.
        joined = payments.hint("shuffle_hash").join(self._orders, "order_id", "left")
        joined = replace_folder(joined, f"{self._scratch}/joined")

        pending_dir = self._waiting / f"batch_id={batch_id}"
        replace_folder(
            joined.filter(isnull("is_known")).select(*payments.columns),
            str(pending_dir),
        )
        if should_retry:
            (pending_dir / f"{_RETRY_MARKER}{batch_id}").write_text("")
        return joined.filter("is_known").drop("is_known")

    def _renew_orders(self, batch_id: int) -> None:
        landing_version = get_landing_version(
            self._spark, self._lake_dir, "orders", "customers"
        )
        if landing_version != self._landing:
            orders = self._orders_of(open_lake(self._spark, self._lake_dir)).withColumn(
                "is_known", lit(True)
            )
            self._orders = materialize_bucketed(
                orders, "order_id", f"{self._scratch}/orders"
            )
            self._landing, self._renewed_in = landing_version, batch_id

    def _folders_before(self, batch_id: int) -> list[str]:
        """Return the pending payment directories from the last retry batch up to, but excluding, ``batch_id``."""
        retry_batch_ids = (
            int(name.removeprefix(_RETRY_MARKER))
            for name in self._waiting.names(f"*/{_RETRY_MARKER}*")
        )
        start_batch_id = max(
            (prior_id for prior_id in retry_batch_ids if prior_id < batch_id), default=0
        )
        return [
            str(self._waiting / f"batch_id={prior_id}")
            for prior_id in range(start_batch_id, batch_id)
        ]
