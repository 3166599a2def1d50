"""Full-overwrite writers for Parquet folders."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tenderlake.session import create_small_df
from tenderlake.sinks.scratch import DENSE_CODEC, new_run_folder
from tenderlake.sources.storage import StoragePath

log = logging.getLogger(__name__)

_VERSION_MARKER = "_version_"
_WRITE_OPTIONS = {
    "compression": DENSE_CODEC,
    "partitionOverwriteMode": "static",
    # A row may contain an entire input file, so Parquet must not wait for 100 rows before checking the page size.
    "parquet.page.size.row.check.min": "1",
}


def replace_folder(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a Parquet folder and read it back. The schema is written even if there are no rows."""
    rows.write.options(**_WRITE_OPTIONS).parquet(
        path, mode="overwrite", partitionBy=list(partition_by) or None
    )
    log.info("Wrote %s", path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_output(rows: DataFrame, name: str, output_dir: str | None) -> DataFrame:
    """Overwrite the folder ``name`` in ``output_dir``, which defaults to a new run folder."""
    return replace_folder(
        rows, f"{output_dir or new_run_folder(rows.sparkSession, name)}/{name}"
    )


class VersionedFolder:
    """A folder that retains the latest ``keep`` versions of a dataset, so readers never see a partial write.

    A version is committed only once its marker file exists, so an interrupted write leaves the previous version
    current. Subfolders are reused round-robin, which bounds storage use without any cleanup.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 2):
        self._spark = spark
        self._root = StoragePath(spark, path)
        self._keep = keep

    def folder(self, version: int) -> StoragePath:
        """Return the storage path of a version."""
        return self._root / f"slot_{version % self._keep}"

    def latest(self, before: int | None = None) -> int:
        """Return the latest committed version (earlier than ``before``, if given), or -1 if there is none."""
        versions = (
            int(marker.removeprefix(_VERSION_MARKER))
            for marker in self._root.names(f"*/{_VERSION_MARKER}*")
        )
        return max(
            (version for version in versions if before is None or version < before),
            default=-1,
        )

    def read(self, version: int, schema: str) -> DataFrame:
        """Read a version. Version -1 returns an empty DataFrame."""
        if version < 0:
            return create_small_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(str(self.folder(version)))

    def write(
        self, rows: DataFrame, version: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write and commit a version, overwriting it if it already exists."""
        folder = self.folder(version)
        replace_folder(rows, str(folder), partition_by)
        (folder / f"{_VERSION_MARKER}{version}").write_text("")
