"""Write parsed CSV files to the raw lake."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import avg, col, concat, count, lit, posexplode

from tenderlake.errors import MalformedFileError
from tenderlake.functions import csv_syntax as csv
from tenderlake.session import run_concurrently

log = logging.getLogger(__name__)

MAX_COLUMNS = 10_000
_MAX_REPORTED_DEFECTS = 50


def _validate_and_merge_columns(files: DataFrame) -> dict[str, list[str]]:
    """Merge each table's columns across its files, ordered by average position. Raise if any file is malformed."""
    defect = csv.defect(col("columns"), col("complete"), col("width"))
    defects_df = (
        files.select(concat("file", lit(" "), defect).alias("defect"))
        .dropna()
        .orderBy("defect")
    )
    if reported_defects := defects_df.take(_MAX_REPORTED_DEFECTS):
        raise MalformedFileError("; ".join(row.defect for row in reported_defects))
    # Collect only one row per column of the merged schemas, regardless of the number of files.
    columns = files.select(
        "table_name", posexplode("columns").alias("position", "name")
    )
    positions = (
        columns.groupBy("table_name", "name")
        .agg(avg("position").alias("position"))
        .take(MAX_COLUMNS + 1)
    )
    if len(positions) > MAX_COLUMNS:
        raise MalformedFileError(
            f"The headers name over {MAX_COLUMNS} columns; some files seem to start with data"
        )
    schemas: dict[str, list[str]] = {}
    for column in sorted(
        positions, key=lambda column: (column.table_name, column.position, column.name)
    ):
        schemas.setdefault(column.table_name, []).append(column.name)
    return schemas


def land_records(
    files: DataFrame,
    records: DataFrame,
    get_path: Callable[[str], str],
    required_columns: Mapping[str, Sequence[str]] | None = None,
) -> dict[str, int]:
    """Overwrite each table's Parquet folder with its records, matching columns by name. Return row counts by table.

    ``files`` has one row per file with ``table_name``, ``file``, ``columns``, ``complete`` (whether all quotes are
    closed) and ``width`` (the maximum field count). ``records`` has ``table_name``, ``columns`` and ``fields``.
    All files are validated before any write, so malformed input leaves the lake unchanged. The tables and columns
    in ``required_columns`` are written even if no file contains them.
    """
    schemas = _validate_and_merge_columns(files)
    for table, columns in (required_columns or {}).items():
        schemas[table] = list(dict.fromkeys([*schemas.get(table, []), *columns]))

    def write(table: str) -> int:
        df = csv.select_fields(
            records.filter(col("table_name") == table), schemas[table]
        )
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.parquet(
            get_path(table), mode="overwrite"
        )
        log.info(
            "Landed %d rows of %s in %s",
            observation.get["rows"],
            table,
            get_path(table),
        )
        return observation.get["rows"]

    return dict(
        zip(
            schemas,
            run_concurrently(
                files.sparkSession, [partial(write, table) for table in schemas]
            ),
        )
    )
