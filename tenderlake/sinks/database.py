"""Spark catalog tables that are replaced atomically, so queries never see an empty or partially written table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenderlake.sinks.folders import VersionedFolder
from tenderlake.sources.storage import StoragePath


def quote_identifier(*names: str) -> str:
    """Build a qualified SQL identifier, quoting and escaping each part."""
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


class Database:
    """A database of external Parquet tables in a subfolder of ``folder``.

    New data is written alongside the current version, and the table location changes only after the write completes.
    """

    def __init__(self, spark: SparkSession, name: str, folder: str):
        self._spark, self._name = spark, name
        self._folder = StoragePath(spark, folder) / name

    def exists(self) -> bool:
        """Return whether the database exists in the catalog."""
        return self._spark.catalog.databaseExists(quote_identifier(self._name))

    def has_table(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self._spark.catalog.tableExists(quote_identifier(self._name, table))

    def read(self, table: str) -> DataFrame:
        """Read a table as a DataFrame."""
        return self._spark.table(quote_identifier(self._name, table))

    def versions(self, table: str) -> VersionedFolder:
        """Return the folder containing the table's current and previous versions."""
        return VersionedFolder(self._spark, str(self._folder / table))

    def point_at(self, table: str, schema_ddl: str, location: StoragePath) -> None:
        """Set a table's location, creating the database and table if they do not exist."""
        qualified_name = quote_identifier(self._name, table)
        sql = self._spark.sql
        if self.has_table(table):
            sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {{uri}}", uri=location.uri()
            )
        else:
            sql(
                f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self._name)} LOCATION {{uri}}",
                uri=self._folder.uri(),
            )
            sql(
                f"CREATE TABLE {qualified_name} ({schema_ddl}) USING parquet LOCATION {{uri}}",
                uri=location.uri(),
            )

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame over the written data."""
        versions = self.versions(table)
        version = versions.latest() + 1
        versions.write(rows, version)
        schema_ddl = ", ".join(
            f"{quote_identifier(column)} {dtype}" for column, dtype in rows.dtypes
        )
        self.point_at(table, schema_ddl, versions.folder(version))
        return self.read(table)
