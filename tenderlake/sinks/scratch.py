"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession

from tenderlake.errors import MissingInputError
from tenderlake.session import get_partition_count
from tenderlake.sources.storage import StoragePath

# For large datasets that consist mostly of IDs, which Spark's default codec compresses poorly.
DENSE_CODEC = "zstd"

_transient_roots: dict[str, str] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder in local mode only."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise MissingInputError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tenderlake-"))
    return context.getCheckpointDir()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """Return a unique default output path for a job. Its data persists after the application exits."""
    return f"{get_checkpoint_folder(spark)}/tenderlake/{job}-{uuid.uuid4().hex}"


def new_transient_folder(spark: SparkSession) -> str:
    """Return a unique path for intermediate data, which is deleted when the application exits."""
    checkpoint_dir = get_checkpoint_folder(spark)
    if checkpoint_dir not in _transient_roots:
        root = StoragePath(spark, new_run_folder(spark, "transient"))
        root.make_transient_folder()
        _transient_roots[checkpoint_dir] = str(root)
    return f"{_transient_roots[checkpoint_dir]}/{uuid.uuid4().hex}"


def _stored(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> DataFrame:
    rows.write.parquet(
        path,
        mode="overwrite",
        partitionBy=list(partition_by) or None,
        compression=codec,
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), codec: str | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet in shared scratch storage and read it back, so it is computed only once.

    Unlike a cache, the copy survives executor loss. It also truncates the lineage, allows column pruning in later
    reads and gives the planner accurate size statistics.
    """
    return _stored(rows, new_transient_folder(rows.sparkSession), partition_by, codec)


def make_alternating_materializer(
    spark: SparkSession,
) -> Callable[[DataFrame], DataFrame]:
    """Return a variant of :func:`materialize` that alternates between two folders.

    Use it in loops where each iteration reads only the previous iteration's output.
    """
    folders = cycle([new_transient_folder(spark), new_transient_folder(spark)])
    return lambda rows: _stored(rows, next(folders))


def materialize_bucketed(
    rows: DataFrame,
    key: str,
    folder: str | None = None,
    buckets: int | None = None,
    codec: str | None = None,
) -> DataFrame:
    """Materialize a DataFrame with few rows per ``key``, bucketed so that later joins on the key do not shuffle it.

    Buckets are sorted, so a filter on the key skips most Parquet pages. A transient ``folder`` can be reused.
    """
    spark = rows.sparkSession
    buckets = buckets or get_partition_count(spark)
    table_name = f"tenderlake_{uuid.uuid4().hex}"
    location = StoragePath(spark, folder or new_transient_folder(spark)).uri()
    writer = rows.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
    if codec:
        writer = writer.option("compression", codec)
    writer.saveAsTable(table_name, format="parquet", mode="overwrite", path=location)
    return _detach_table(spark, table_name)


def read_bucketed(
    spark: SparkSession, folder: str, schema: str, key: str, buckets: int
) -> DataFrame:
    """Read the :func:`materialize_bucketed` outputs in the subfolders of ``folder`` as one bucketed table."""
    table_name = f"tenderlake_{uuid.uuid4().hex}"
    location = (
        StoragePath(spark, folder).uri().replace("\\", "\\\\").replace("'", "\\'")
    )
    layout_ddl = f"OPTIONS (recursiveFileLookup true) CLUSTERED BY ({key}) INTO {buckets} BUCKETS"
    spark.sql(
        f"CREATE TABLE {table_name} ({schema}) USING parquet {layout_ddl} LOCATION '{location}'"
    )
    return _detach_table(spark, table_name)


def _detach_table(spark: SparkSession, table_name: str) -> DataFrame:
    """Read an external table and drop its catalog entry, preserving the files and the DataFrame's bucketing."""
    df = spark.table(table_name)
    spark.sql(f"DROP TABLE {table_name}")
    return df
