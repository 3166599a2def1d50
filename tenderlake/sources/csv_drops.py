"""Read CSV deliveries (drops) from a table with one row per file: ``drop_id``, ``file_name`` and ``content``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    format_string,
    isnull,
    lit,
    posexplode,
    raise_error,
    size,
    when,
)

from tenderlake.functions import csv_syntax as csv
from tenderlake.sources.lake import read_table
from tenderlake.sources.manifest import (
    KNOWN_TABLES,
    OPTIONAL_TABLES,
    REQUIRED_TABLES,
    export_name,
)

FILE_KEY = ("drop_id", "file_name")
RECORDS_PER_BLOCK = 10_000


def read_drops(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Read the table of delivered files from ``drops_dir``."""
    return read_table(spark, f"{drops_dir}/csv_drops.parquet")


def file_label() -> Column:
    """Build the label that identifies a delivered file in messages."""
    return format_string("%s of drop %d", "file_name", "drop_id")


def is_known_file() -> Column:
    """Check whether the file name exactly matches a required or optional export."""
    return col("file_name").isin([export_name(table) for table in KNOWN_TABLES])


def delivery_status(files: DataFrame) -> DataFrame:
    """Return each drop's ``known_files``, acceptance status and missing exports, without reading file contents."""
    drops = files.groupBy("drop_id").agg(
        collect_set(when(is_known_file(), col("file_name"))).alias("known_files"),
        count_if(~is_known_file()).alias("ignored_files"),
    )

    def format_missing_files(tables: Sequence[str]) -> Column:
        return array_join(
            array_except(lit([export_name(table) for table in tables]), "known_files"),
            ", ",
        )

    missing_required = format_missing_files(REQUIRED_TABLES)
    return drops.select(
        "drop_id",
        (missing_required == "").alias("accepted"),
        missing_required.alias("missing_required"),
        format_missing_files(OPTIONAL_TABLES).alias("skipped_optional"),
        "ignored_files",
        "known_files",
    )


def accepted_files(files: DataFrame, status: DataFrame) -> DataFrame:
    """Return the known files of the drops accepted by :func:`delivery_status`.

    Uses an anti join because the rejected files are the smaller set to join against.
    """
    rejected_files = status.filter("NOT accepted").select(
        "drop_id", explode("known_files").alias("file_name")
    )
    return files.filter(is_known_file()).join(
        rejected_files, list(FILE_KEY), "left_anti"
    )


def decode_files(files: DataFrame) -> DataFrame:
    """Decode each file and return its ``encoding``, ``text``, ``header`` record and raw column ``names``."""
    content, is_utf8 = col("content"), col("utf8")
    decoded = files.withColumn("utf8", csv.is_utf8(content)).select(
        *FILE_KEY,
        when(is_utf8, csv.UTF8).otherwise(csv.LATIN1).alias("encoding"),
        csv.strip_bom(csv.decode(content, is_utf8)).alias("text"),
    )
    with_header = decoded.withColumn("header", csv.extract_header(col("text")))
    return with_header.withColumn("names", csv.parse_header_names(col("header")))


def split_into_blocks(
    files: DataFrame, records_per_block: int = RECORDS_PER_BLOCK
) -> DataFrame:
    """Split files into one row per ``block`` of records.

    Each row carries the file's ``columns`` and a ``complete`` flag that is true if the header's quotes are closed.
    Every file has a block at ``position`` 0. The task that reads a file only finds the record boundaries; the blocks
    are then repartitioned, so a large file or drop does not cause a straggler task.
    """
    with_metadata = decode_files(files).withColumns(
        {
            "columns": csv.normalise_names(col("names")),
            "complete": csv.is_complete_record(col("header")),
        }
    )
    blocks = posexplode(csv.split_record_blocks(col("text"), records_per_block)).alias(
        "position", "block"
    )
    return with_metadata.select(
        *FILE_KEY, "encoding", "columns", "complete", blocks
    ).repartition(*FILE_KEY, "position")


def parse_blocks(blocks: DataFrame) -> DataFrame:
    """Parse blocks into one row per record, with its raw ``fields`` and a ``complete`` flag for closed quotes.

    Empty lines become ``blank`` rows without fields, so every block produces at least one row.
    """
    record = col("record")
    lines = blocks.withColumn("record", explode(csv.split_records(col("block")))).drop(
        "block"
    )
    records = lines.withColumn("record", csv.strip_carriage_return(record))
    parsed_columns = {
        "blank": record == "",
        "fields": csv.split_fields(record),
        "complete": col("complete") & csv.is_complete_record(record),
    }
    return records.withColumns(parsed_columns).drop("record")


def read_columns(
    blocks: DataFrame, columns: Sequence[str], *passthrough_columns: str
) -> DataFrame:
    """Select ``passthrough_columns``, then the requested CSV columns as strings (null if the file lacks the column).

    An empty file produces no records. A malformed file fails the job with an error that names the file.
    """
    defect = csv.defect(col("columns"), col("complete"), size("fields"))
    parse_error = raise_error(concat_ws(" ", file_label(), defect))
    is_record = when(isnull(defect) | (size("columns") == 0), ~col("blank")).otherwise(
        parse_error
    )
    return csv.select_fields(
        parse_blocks(blocks).filter(is_record), columns, *passthrough_columns
    )
