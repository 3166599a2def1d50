"""Typed, sorted warehouse tables in the Spark catalog that dashboards query with SQL."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    lit,
    monotonically_increasing_id,
    when,
)

from tenderlake.errors import MissingInputError, SchemaMismatchError
from tenderlake.functions.money import to_decimal_amount, total
from tenderlake.marts.schemas import MARTS, Mart
from tenderlake.operators.joins import union_all
from tenderlake.sinks.database import Database
from tenderlake.sources.storage import StoragePath

log = logging.getLogger(__name__)

_LOADED, _QUARANTINED = "loaded", "quarantined"


def _load_status(mart: Mart) -> Column:
    """Label a row as quarantined if it has a negative integer or a null non-string column, otherwise as loaded."""
    negative_checks = [col(column) < 0 for column in mart.columns_of("int", "bigint")]
    null_checks = [
        isnull(column) for column, dtype in mart.columns.items() if dtype != "string"
    ]
    return when(reduce(or_, negative_checks + null_checks), _QUARANTINED).otherwise(
        _LOADED
    )


@dataclass(frozen=True)
class LoadReport:
    """Loaded and quarantined row counts for a mart, plus metrics (``figures``) computed over all rows."""

    loaded: int
    quarantined: int
    figures: dict[str, Any] = field(default_factory=dict, hash=False)


class Warehouse:
    """The four mart tables of one database. They contain no nulls or negative integers.

    All table state is stored under ``folder``, so a later session can attach them even without a metastore.
    """

    def __init__(self, spark: SparkSession, database: str, folder: str):
        self.spark = spark
        self.database = database
        self._tables = Database(spark, database, folder)

    def create(self) -> None:
        """Create the database and any missing tables, and publish any load interrupted after its write completed."""
        for mart in MARTS:
            if self._was_loaded(mart) or not self._tables.has_table(mart.name):
                self._point_at_latest_load(mart)

    def attach(self) -> None:
        """Register previously loaded tables if the database is not in the catalog, e.g. without a metastore.

        If the database exists, the catalog is left unchanged, so dropped tables are not restored.
        """
        if not self._tables.exists():
            for mart in filter(self._was_loaded, MARTS):
                self._point_at_latest_load(mart)

    def require_tables(self) -> None:
        """Raise ``MissingInputError`` listing any of the four tables that are missing from the catalog."""
        if missing_tables := [
            mart.name for mart in MARTS if not self._tables.has_table(mart.name)
        ]:
            raise MissingInputError(
                f"Database {self.database} lacks {', '.join(missing_tables)}"
            )

    def table(self, mart: Mart) -> DataFrame:
        """Read a mart's warehouse table."""
        return self._tables.read(mart.name)

    def quarantined(self, mart: Mart) -> DataFrame:
        """Read the rows quarantined by the table's latest load."""
        return self.spark.read.schema(mart.ddl).parquet(
            str(self._latest_rows(mart, _QUARANTINED))
        )

    def load(self, mart: Mart, df: DataFrame, *measures: Column) -> LoadReport:
        """Overwrite a table. Range partitioning samples ``df`` first, so it should come from a stored mart.

        Null strings become ``''``. Invalid rows are quarantined in the same pass, which also computes
        ``measures``: named aggregates over both loaded and quarantined rows.
        """
        if self.table(mart).dtypes != list(mart.columns.items()):
            raise SchemaMismatchError(
                f"Table {self.database}.{mart.name} exists with other columns than the mart's"
            )
        labelled_df = (
            mart.conform(df).fillna("").withColumn("outcome", _load_status(mart))
        )
        sort_keys = ["outcome", *mart.sort_keys]
        # The row ID breaks ties between equal sort keys, so a hot key is spread across multiple files.
        sorted_df = labelled_df.repartitionByRange(
            *sort_keys, monotonically_increasing_id()
        ).sortWithinPartitions(*sort_keys)

        observation = Observation()
        versions = self._tables.versions(mart.name)
        count_exprs = (
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in (_LOADED, _QUARANTINED)
        )
        versions.write(
            sorted_df.observe(observation, *count_exprs, *measures),
            versions.latest() + 1,
            partition_by=["outcome"],
        )
        self._point_at_latest_load(mart)

        metrics = dict(observation.get)
        report = LoadReport(metrics.pop(_LOADED), metrics.pop(_QUARANTINED), metrics)
        log.info(
            "%s.%s: %d rows loaded, %d quarantined",
            self.database,
            mart.name,
            report.loaded,
            report.quarantined,
        )
        return report

    def holds(self, mart: Mart, source: str) -> bool:
        """Return whether ``source`` is the recorded source of the table's latest load."""
        return self._was_loaded(mart) and self._source_note(mart).read_text() == source

    def note_source(self, mart: Mart, source: str) -> None:
        """Record the source of the table's latest load in a marker file that is stored and removed with its data."""
        self._source_note(mart).write_text(source)

    def row_counts(self, with_value: bool = False) -> DataFrame:
        """Return ``table_name``, ``row_count`` and ``has_rows`` for each stored table. This is read-only.

        ``with_value`` adds ``value``, the table's total payment value, in the same pass.
        """
        self.require_tables()
        count_exprs = [
            count("*").alias("row_count"),
            (count("*") > 0).alias("has_rows"),
        ]

        def count_rows(mart: Mart) -> DataFrame:
            value_exprs = (
                [total(to_decimal_amount(mart.value_column)).alias("value")]
                if with_value
                else []
            )
            return self.table(mart).agg(
                lit(mart.name).alias("table_name"), *count_exprs, *value_exprs
            )

        return union_all(map(count_rows, MARTS))

    def _was_loaded(self, mart: Mart) -> bool:
        return self._tables.versions(mart.name).latest() >= 0

    def _source_note(self, mart: Mart) -> StoragePath:
        versions = self._tables.versions(mart.name)
        return versions.folder(versions.latest()) / "_source"

    def _latest_rows(self, mart: Mart, outcome: str) -> StoragePath:
        """Return the latest load's partition folder for ``outcome``, creating an empty one if it had no rows."""
        versions = self._tables.versions(mart.name)
        folder = versions.folder(versions.latest()) / f"outcome={outcome}"
        folder.make_folder()
        return folder

    def _point_at_latest_load(self, mart: Mart) -> None:
        self._tables.point_at(mart.name, mart.ddl, self._latest_rows(mart, _LOADED))
