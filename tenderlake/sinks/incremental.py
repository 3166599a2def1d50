"""Incremental Parquet tables that tolerate interruption at any point. Each table assumes a single writer."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, lit, max_by, struct
from pyspark.sql.types import StructType

from tenderlake.session import get_partition_count, create_small_df
from tenderlake.sinks.folders import VersionedFolder, replace_folder
from tenderlake.sinks.scratch import materialize_bucketed, read_bucketed
from tenderlake.sources.storage import StoragePath


class BatchTable:
    """An append-only table with one folder per batch. Replaying a batch overwrites it, so writes are idempotent."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        StoragePath(spark, path).make_folder()

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return a DataFrame over the written data."""
        return replace_folder(
            df.to(StructType.fromDDL(self._schema)), f"{self._path}/batch_id={batch_id}"
        )

    def read(self) -> DataFrame:
        """Read all rows, including their ``batch_id``."""
        return self._spark.read.schema(f"{self._schema}, batch_id bigint").parquet(
            self._path
        )

    def latest_batch(self) -> int:
        """Return the latest batch ID, or -1 if no batch has been written."""
        folders = StoragePath(self._spark, self._path).names("batch_id=*")
        return max(
            (int(folder.removeprefix("batch_id=")) for folder in folders), default=-1
        )


class BucketedLog:
    """An append-only table with few rows per key, bucketed so that key lookups never shuffle or sort it.

    Each batch has its own folder. Replaying a batch overwrites it, so writes are idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._spark = spark
        self._path = path
        self.key = key
        self._layout = StoragePath(spark, path) / "_layout"

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch. Batch 0 permanently sets the schema and bucket count."""
        if batch_id == 0:
            self._layout.write_text(
                json.dumps(
                    [df.schema.toNullable().toDDL(), get_partition_count(self._spark)]
                )
            )
        _, num_buckets = json.loads(self._layout.read_text())
        materialize_bucketed(
            df, self.key, f"{self._path}/batch_{batch_id}", num_buckets
        )

    def rows_of(self, keys_df: DataFrame) -> DataFrame:
        """Look up rows by key in one scan, preserving key partitioning. ``keys_df`` may contain duplicates."""
        schema, num_buckets = json.loads(self._layout.read_text())
        bucketed_df = read_bucketed(
            self._spark, self._path, schema, self.key, num_buckets
        )
        distinct_keys_df = (
            keys_df.select(self.key).distinct().repartition(num_buckets, self.key)
        )
        return bucketed_df.join(
            distinct_keys_df.hint("shuffle_hash"), self.key, "left_semi"
        )


class KeyedTable:
    """A merge-on-read table with one row per key, for updates spread across the key space. Keys must not be null.

    Each batch stores only its upserted rows, and readers take the latest row per key. The table is compacted into
    a full snapshot every ``compact_every`` batches, which bounds the number of batches to read. Batch IDs are
    sequential. Each batch builds on the previous one, so replaying the latest batch is idempotent.
    """

    # Part of the storage layout: a table must always be opened with the value it was written with.
    compact_every = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._schema = schema
        self._keys = list(keys)
        self._batches = VersionedFolder(spark, path, keep=self.compact_every + 1)

    def next_batch(self) -> int:
        """Return the next batch ID, which is the number of batches applied so far."""
        return self._batches.latest() + 1

    def next_compacted_batch(self) -> int:
        """Return the ID of the next batch that writes a full snapshot."""
        return math.ceil(self.next_batch() / self.compact_every) * self.compact_every

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch ``before``.

        The compacted snapshot is not shuffled as long as the subsequent changes are small.
        """
        batch_ids = self._batches_before(
            self.next_batch() if before is None else before
        )
        snapshot_df = self._scan(batch_ids[:1]).drop("batch_id")
        changes_df = self._scan(batch_ids[1:])
        if len(batch_ids) < 2:
            return snapshot_df
        unchanged_df = snapshot_df.join(changes_df, self._keys, "left_anti")
        return unchanged_df.unionByName(self._newest(changes_df)).select(
            *snapshot_df.columns
        )

    def rows_of(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Look up the latest row for each given key prior to batch ``before``, in one scan."""
        return self._newest(
            self._scan(self._batches_before(before)).join(
                keys_df, self._keys, "left_semi"
            )
        )

    def start_over(self, df: DataFrame, batch_id: int) -> None:
        """Reset the table to ``df`` as of ``batch_id``, which must come from :meth:`next_compacted_batch`."""
        self._batches.write(self._stamped(df, batch_id), batch_id)

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Insert rows with new keys and update rows with existing keys."""
        batch_df = self._stamped(df, batch_id)
        if batch_id and batch_id % self.compact_every == 0:
            history_df = self._scan(self._batches_before(batch_id)).union(batch_df)
            batch_df = self._stamped(self._newest(history_df), batch_id)
        self._batches.write(batch_df, batch_id)

    def merge(
        self,
        changes_df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        batch_id: int,
    ) -> None:
        """Union the changes with the existing rows for their keys, apply ``combine`` and upsert the result.

        ``changes_df`` must have one row per key and is read twice. ``combine`` must also return one row per key.
        """
        self.upsert(
            (
                combine(self.rows_of(changes_df, batch_id).unionByName(changes_df))
                if batch_id
                else changes_df
            ),
            batch_id,
        )

    def _stamped(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.to(StructType.fromDDL(self._schema)).withColumn(
            "batch_id", lit(batch_id).cast("long")
        )

    def _batches_before(self, batch_id: int) -> range:
        """Return the batch IDs from the preceding snapshot up to, but excluding, ``batch_id``."""
        previous_id = batch_id - 1
        return range(max(previous_id - previous_id % self.compact_every, 0), batch_id)

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        schema = f"{self._schema}, batch_id bigint"
        folders = [str(self._batches.folder(batch_id)) for batch_id in batch_ids]
        return (
            self._spark.read.schema(schema).parquet(*folders)
            if folders
            else create_small_df(self._spark, [], schema)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        payload = struct(*df.drop(*self._keys, "batch_id").columns)
        return (
            df.groupBy(*self._keys)
            .agg(max_by(payload, "batch_id").alias("row"))
            .select(*self._keys, "row.*")
        )


class PartitionedTable:
    """A plain table with few partitions, such as months, that is updated by dynamic partition overwrite.

    Spark commits partitions one at a time, so an interrupted commit could lose one. Target partitions are therefore
    recorded in a marker file before the write, and the next writer must restore any still listed by :meth:`in_doubt`.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_column: str
    ):
        self._spark = spark
        self._path = path
        self._partition = partition_column
        self._schema = StructType.fromDDL(schema)
        self._note = StoragePath(spark, path) / "_in_doubt"

    def exists(self) -> bool:
        """Return whether :meth:`overwrite` has completed."""
        return self._note.exists()

    def in_doubt(self) -> list[str]:
        """Return the partitions affected by an interrupted partition overwrite."""
        return self._note.read_text().splitlines()

    def read(self) -> DataFrame:
        """Read all rows."""
        return (
            self._spark.read.schema(self._schema)
            .parquet(self._path)
            .select(*self._schema.names)
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct non-null partition values in ``df``, sorted."""
        return sorted(
            row[0] for row in df.select(self._partition).dropna().distinct().collect()
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition column to avoid small files. Unlike a repartition, this splits large partitions."""
        return df.hint("rebalance", self._partition)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        replace_folder(
            self.clustered(df.to(self._schema)), self._path, [self._partition]
        )
        self._note.write_text("")

    def replace_partitions(
        self, partition_values: Sequence[str], df: DataFrame
    ) -> None:
        """Overwrite the given partitions with their rows from ``df``, removing any partition that has none."""
        observation = Observation()
        filtered_df = df.filter(col(self._partition).isin(list(partition_values))).to(
            self._schema
        )
        writer = filtered_df.observe(
            observation, collect_set(self._partition).alias("values")
        ).write.partitionBy(self._partition)
        self._note.write_text("\n".join(partition_values))
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self._path, mode="overwrite"
        )
        for value in set(partition_values) - set(observation.get["values"]):
            self._clear_partition(value)
        self._note.write_text("")

    def _clear_partition(self, value: str) -> None:
        """Truncate one partition, using a separate session to set the required static overwrite mode."""
        session = self._spark.newSession()
        session.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
        existing_df = session.read.schema(self._schema).parquet(self._path)
        if existing_df.filter(col(self._partition) == value).isEmpty():
            return
        existing_df.createTempView("stored")
        null_columns = ", ".join(["NULL"] * (len(self._schema) - 1))
        target = f"stored PARTITION ({self._partition} = {{value}})"
        session.sql(
            f"INSERT OVERWRITE {target} SELECT {null_columns} WHERE false", value=value
        )
