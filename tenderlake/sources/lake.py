"""Read the raw layer of the lake: one Parquet table per export, storing the exported text unchanged."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tenderlake.errors import MissingInputError
from tenderlake.operators.skew import HotKeys, find_hot_keys
from tenderlake.sources.storage import StoragePath


def raw_table_path(lake_dir: str, table: str) -> str:
    """Return the path of a raw table, which may be a single file or a directory."""
    return f"{lake_dir}/raw_{table}.parquet"


def get_landing_version(spark: SparkSession, lake_dir: str, *tables: str) -> list[int]:
    """Return a version that changes whenever one of the tables is landed, without listing data files."""
    patterns = ("_SUCCESS", "{load_date,batch_id}=*", "{load_date,batch_id}=*/_SUCCESS")
    return [
        StoragePath(spark, raw_table_path(lake_dir, table)).last_change(*patterns)
        for table in tables
    ]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, raising ``MissingInputError`` if there is none at ``path``."""
    # Columns may differ between load_date or batch_id partitions, so their schemas must be merged.
    is_partitioned = bool(StoragePath(spark, path).names("{load_date,batch_id}=*"))
    try:
        return spark.read.parquet(path, mergeSchema=is_partitioned)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(f"No Parquet table at {path}") from error
        raise


class RawTables:
    """Access raw tables by name, such as ``raw["orders"]``. Each table is opened on first access and then reused."""

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open_table = cache(open_table)
        self._hot_keys = cache(lambda table, key: find_hot_keys(self[table], key))

    def __getitem__(self, table: str) -> DataFrame:
        return self._open_table(table)

    def hot_keys(self, table: str, key: str) -> HotKeys:
        """Return the skewed values of a table's join key, computed once and reused across joins."""
        return self._hot_keys(table, key)

    def replacing(self, **overrides: DataFrame) -> RawTables:
        """Return a view of the lake with the named tables replaced by the given DataFrames."""
        return RawTables(
            lambda table: overrides[table] if table in overrides else self[table]
        )

    def loaded_before(self, cutoff_date: datetime.date) -> RawTables:
        """Filter each table to the rows loaded before ``cutoff_date``."""
        return RawTables(
            lambda table: self[table].filter(col("load_date") < cutoff_date)
        )

    def loaded_since(self, start_date: datetime.date) -> RawTables:
        """Filter each table to the rows loaded on or after ``start_date``."""
        return RawTables(
            lambda table: self[table].filter(col("load_date") >= start_date)
        )

    def loaded_on(
        self, load_dates: Sequence[datetime.date], or_since: datetime.date
    ) -> RawTables:
        """Filter each table to the rows loaded on one of ``load_dates``, or on or after ``or_since``.

        Partition pruning applies to tables partitioned by load date.
        """
        date_filter = col("load_date").isin(list(load_dates)) | (
            col("load_date") >= or_since
        )
        return RawTables(lambda table: self[table].filter(date_filter))

    def require(self, columns_by_table: Mapping[str, Sequence[str]]) -> None:
        """Validate that the given tables and columns exist, raising one error that lists everything missing."""
        errors = []
        for table, required_columns in columns_by_table.items():
            try:
                missing_columns = [
                    column
                    for column in required_columns
                    if column not in self[table].columns
                ]
            except MissingInputError as error:
                errors.append(str(error))
                continue
            if missing_columns:
                errors.append(f"Raw table {table} lacks {', '.join(missing_columns)}")
        if errors:
            raise MissingInputError("; ".join(errors))


def open_lake(spark: SparkSession, lake_dir: str) -> RawTables:
    """Return a lazy accessor for the raw tables in ``lake_dir``."""
    return RawTables(lambda table: read_table(spark, raw_table_path(lake_dir, table)))
