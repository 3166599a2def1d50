"""Ingestion of CSV deliveries into the raw lake.

All values are landed as raw strings, so ids keep their leading zeros. Type casting happens during cleaning.
A delivery overwrites the raw tables. With a ``load_date``, it overwrites only that date's partition, so daily
deliveries accumulate and incremental merges read only the new ones.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_and,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    size,
    struct,
    substring_index,
    when,
)

from tenderlake.errors import MissingInputError, SchemaMismatchError
from tenderlake.functions import csv_syntax as csv
from tenderlake.functions.money import total
from tenderlake.operators.joins import union_all
from tenderlake.session import run_concurrently, create_small_df
from tenderlake.sinks.folders import replace_folder
from tenderlake.sinks.landing import land_records
from tenderlake.sinks.scratch import materialize, new_run_folder, new_transient_folder
from tenderlake.sources.csv_drops import (
    FILE_KEY,
    accepted_files,
    split_into_blocks,
    delivery_status,
    file_label,
    parse_blocks,
    read_columns,
    read_drops,
)
from tenderlake.sources.csv_folder import find_exports, parsed_exports
from tenderlake.sources.lake import RawTables, raw_table_path, read_table
from tenderlake.sources.manifest import KNOWN_TABLES, export_name
from tenderlake.sources.storage import StoragePath

log = logging.getLogger(__name__)

REVIEW_COLUMNS = (
    "review_id",
    "order_id",
    "review_score",
    "review_comment",
    "review_created_at",
)


def _make_path_resolver(
    spark: SparkSession, lake_dir: str, load_date: datetime.date | None
) -> Callable[[str], str]:
    """Return a function that maps a table name to the path a delivery overwrites."""
    if load_date is None:
        return partial(raw_table_path, lake_dir)
    for table in KNOWN_TABLES:
        path = StoragePath(spark, raw_table_path(lake_dir, table))
        if path.exists() and not path.names("load_date=*"):
            raise SchemaMismatchError(
                f"{path} is not stored by load date, so a day's load cannot be added to it"
            )
    return lambda table: f"{raw_table_path(lake_dir, table)}/load_date={load_date}"


def land_folder(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str,
    load_date: datetime.date | None = None,
) -> dict[str, int]:
    """Overwrite the raw table for each export in a directory and return the row count written per table.

    Nothing is read if a required export is missing. If an optional export is missing, its table is left unchanged.
    """
    exports = find_exports(spark, input_dir)
    resolve_path = _make_path_resolver(spark, lake_dir, load_date)
    with parsed_exports(spark, exports) as (files_df, records_df):
        return land_records(files_df, records_df, resolve_path)


def stage_files(files_df: DataFrame, staging_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stage delivered files for landing and return their summaries and parsed records.

    Files are decoded once and partitioned by table, so each table's write reads only its own blocks.
    """
    blocks_df = split_into_blocks(files_df).withColumn(
        "table_name", substring_index("file_name", ".", 1)
    )
    records_df = parse_blocks(
        replace_folder(blocks_df, f"{staging_dir}/blocks", ["table_name"])
    )
    is_record = ~col("blank")
    record_stats_df = records_df.withColumns(
        {
            "width": size("fields"),
            "nulls": size("columns") - csv.count_non_null_fields("fields"),
        }
    )
    summaries_df = record_stats_df.groupBy(
        *FILE_KEY, "table_name", "encoding", "columns"
    ).agg(
        count_if(is_record).alias("row_count"),
        total("nulls", where=is_record).alias("null_count"),
        F.max("width").alias("width"),
        bool_and("complete").alias("complete"),
    )
    return replace_folder(summaries_df, f"{staging_dir}/files").withColumn(
        "file", file_label()
    ), records_df.filter(is_record)


def log_delivery_status(status_df: DataFrame) -> None:
    """Log incomplete drops and skipped optional files, one line per combination of missing files."""
    missing_files = when(col("accepted"), col("skipped_optional")).otherwise(
        col("missing_required")
    )
    summary_df = status_df.groupBy("accepted", missing_files.alias("absent")).agg(
        count("*"), F.min("drop_id")
    )
    for accepted, file_names, drop_count, first_drop_id in sorted(summary_df.collect()):
        if not accepted:
            log.warning(
                "Not landing %d drop(s), first %d, for lack of %s",
                drop_count,
                first_drop_id,
                file_names,
            )
        elif file_names:
            log.info(
                "Skipping optional files in %d drop(s), first %d: %s",
                drop_count,
                first_drop_id,
                file_names,
            )


def _truncate_table(spark: SparkSession, path: str) -> None:
    with suppress(MissingInputError):
        replace_folder(
            create_small_df(spark, [], read_table(spark, path).schema.toDDL()), path
        )


def land_drops(
    drops_df: DataFrame,
    lake_dir: str,
    at_least: Mapping[str, Sequence[str]] | None = None,
    load_date: datetime.date | None = None,
) -> DataFrame:
    """Overwrite the raw tables with the files of all complete drops and return one summary row per landed file.

    Each drop's missing files are recorded in the lake's ``delivery_report`` directory. A table from a previous run
    is truncated if no complete drop has a file for it.
    """
    spark = drops_df.sparkSession
    resolve_path = _make_path_resolver(spark, lake_dir, load_date)
    status_df = materialize(delivery_status(drops_df))
    log_delivery_status(status_df)
    files_df, records_df = stage_files(
        accepted_files(drops_df, status_df), new_transient_folder(spark)
    )
    row_counts = land_records(files_df, records_df, resolve_path, at_least)
    replace_folder(status_df, f"{lake_dir}/delivery_report")
    for table in set(KNOWN_TABLES) - set(row_counts):
        _truncate_table(spark, resolve_path(table))
    column_names = array_join("columns", ",").alias("column_names")
    return files_df.select(
        "drop_id", "table_name", "encoding", column_names, "row_count", "null_count"
    )


def read_delivered_tables(
    drops_df: DataFrame, columns_by_table: Mapping[str, Sequence[str]]
) -> RawTables:
    """Read the selected tables and columns from all complete drops, as they would be landed.

    Each file is decoded and parsed once. A table missing from every drop is empty, and a column missing from a file
    is null.
    """
    files_df = accepted_files(drops_df, delivery_status(drops_df)).filter(
        col("file_name").isin(*map(export_name, columns_by_table))
    )
    blocks_df = materialize(split_into_blocks(files_df), ["file_name"])

    def parse_table(table: str) -> DataFrame:
        return materialize(
            read_columns(
                blocks_df.filter(col("file_name") == export_name(table)),
                columns_by_table[table],
            )
        )

    parsed_dfs = run_concurrently(
        drops_df.sparkSession,
        [partial(parse_table, table) for table in columns_by_table],
    )
    return RawTables(dict(zip(columns_by_table, parsed_dfs, strict=True)).__getitem__)


def profile_lake(
    spark: SparkSession, lake_dir: str, tables: Sequence[str]
) -> DataFrame:
    """Return row, null and character counts per landed column, as control totals to reconcile with the source."""

    def profile_table(table: str) -> DataFrame:
        table_df = read_table(spark, raw_table_path(lake_dir, table))
        # Source column names may contain dots or backticks, so use positional aliases.
        names_by_alias = {
            f"column_{position}": name for position, name in enumerate(table_df.columns)
        }
        column_stats = [
            struct(
                lit(table).alias("table_name"),
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(isnull(alias)).alias("null_count"),
                total(length(alias)).alias("char_count"),
            )
            for alias, name in names_by_alias.items()
        ]
        return table_df.toDF(*names_by_alias).agg(array(*column_stats).alias("figures"))

    return union_all(map(profile_table, tables)).select(inline("figures"))


def ingest_csv_drops(
    spark: SparkSession, drops_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Land the complete drops in a table of delivered files; return each landed file's encoding, columns and counts."""
    return land_drops(
        read_drops(spark, drops_dir), lake_dir or new_run_folder(spark, "lake")
    )


def csv_review_records(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Return the records of every delivered review file, landed or not, with free text preserved.

    An empty file yields no records. A malformed file fails the query with an error that identifies the file.
    """
    files_df = read_drops(spark, drops_dir).filter(
        col("file_name") == export_name("order_reviews")
    )
    return read_columns(split_into_blocks(files_df), REVIEW_COLUMNS, "drop_id")
