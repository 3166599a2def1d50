"""Pre-ingestion checks on delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    lit,
    size,
    when,
    zip_with,
)

from tenderlake.functions import csv_syntax as csv
from tenderlake.sources.csv_drops import (
    FILE_KEY,
    decode_files,
    delivery_status,
    read_drops,
)
from tenderlake.sources.manifest import MART_INPUT_COLUMNS, export_name


def check_required_files(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Report whether each drop is complete, which required files are missing and how many files are unexpected."""
    return delivery_status(read_drops(spark, drops_dir)).drop("known_files")


def csv_header_drift(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Check each CSV header against the columns the marts require, before missing ones are silently defaulted."""
    required_by_file = {
        export_name(table): list(columns)
        for table, columns in MART_INPUT_COLUMNS.items()
    }
    files = decode_files(
        read_drops(spark, drops_dir).filter(
            col("file_name").isin(list(required_by_file))
        )
    )
    required = coalesce(
        *(
            when(col("file_name") == name, lit(columns))
            for name, columns in required_by_file.items()
        )
    )
    headers = files.withColumns(
        {"columns": csv.normalise_names(col("names")), "needed": required}
    )

    missing = array_except("needed", "columns")
    unused = F.filter("columns", lambda name: ~array_contains("needed", name))
    renamed = array_remove(
        zip_with(
            "names", "columns", lambda original, normalised: original != normalised
        ),
        False,
    )
    return headers.select(
        *FILE_KEY,
        array_join(missing, ",").alias("missing_columns"),
        array_join(unused, ",").alias("unused_columns"),
        size(renamed).alias("renamed_columns"),
        ((size(missing) == 0) & ~csv.has_duplicates(col("columns"))).alias("usable"),
    )
