"""Helpers for comparing Spark results with the SQL definitions, which DuckDB evaluates over the same files."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tenderlake.definitions import build_relation_sql

# Force the query plans used for large tables by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_OPTIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_sql(
    statement: str, lake_dir: str, loaded_before: datetime.date | str | None = None
) -> pa.Table:
    """Run a SQL statement in DuckDB over the lake's tables, optionally limited to rows loaded before a date."""
    connection = duckdb.connect()
    for path in Path(lake_dir).glob("*.parquet"):
        source = (
            f"read_parquet('{path}/**/*.parquet')"
            if path.is_dir()
            else f"read_parquet('{path}')"
        )
        if loaded_before and "load_date" in connection.sql(f"FROM {source}").columns:
            source += f" WHERE load_date < DATE '{loaded_before}'"
        connection.execute(f"CREATE VIEW {path.stem} AS FROM {source}")
    return pa.table(connection.sql(statement))


def run_sql_definition(
    name: str, lake_dir: str, loaded_before: datetime.date | str | None = None
) -> pa.Table:
    """Run the named SQL definition and return its rows."""
    return run_sql(build_relation_sql(name), lake_dir, loaded_before)


def _values(column: pa.ChunkedArray) -> list:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    ).to_pylist()


def to_tuples(rows: DataFrame | pa.Table | Sequence[tuple]) -> list[tuple]:
    """Convert rows to tuples, with timestamps as naive UTC datetimes."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if not isinstance(rows, pa.Table):
        return [tuple(row) for row in rows]
    return list(zip(*map(_values, rows.columns)))


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        float(f"{value:.9e}") for value in row if isinstance(value, float)
    ]


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
    return left == right


def _layout(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_rows(
    actual: DataFrame | pa.Table | Sequence[tuple],
    expected: pa.Table | Sequence[tuple],
    ordered=False,
):
    """Assert that the rows match, including duplicates. Also compare column names and types if both sides have a schema."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert _layout(actual) == _layout(
            expected
        ), f"{_layout(actual)} instead of {_layout(expected)}"
    actual_rows = to_tuples(actual)
    expected_rows = to_tuples(expected)
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
