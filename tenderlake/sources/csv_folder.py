"""Read a delivery from a directory, where each export is a CSV file or a directory of CSV files of any size.

Files are read as text lines, so Spark can split even a single huge file across many tasks. Most files have one record
per line and are scanned in place twice: once for validation and once for landing. Only files with line breaks inside
quotes need their records reassembled, which costs one more scan of the export if it also contains other files.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    struct,
    when,
)

from tenderlake.errors import MissingInputError
from tenderlake.functions import csv_syntax as csv
from tenderlake.operators.joins import union_all
from tenderlake.session import session_options, create_small_df
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.manifest import KNOWN_TABLES, REQUIRED_TABLES, export_name
from tenderlake.sources.storage import StoragePath, count_input_files

log = logging.getLogger(__name__)

_FILE_KEY = ["table_name", "file", "stitched"]
# Number of low bits in which monotonically_increasing_id() stores the row number within a partition.
_ROW_NUMBER_BITS = 33


def find_exports(spark: SparkSession, input_dir: str) -> dict[str, str]:
    """Return the export paths by table name. Raise an error listing all missing required exports, if any."""
    file_names = set(StoragePath(spark, input_dir).names())
    missing_tables = [
        table for table in KNOWN_TABLES if export_name(table) not in file_names
    ]
    missing_required = [
        export_name(table) for table in missing_tables if table in REQUIRED_TABLES
    ]
    if missing_required:
        raise MissingInputError(
            f"{input_dir} lacks required files: {', '.join(missing_required)}"
        )
    for table in missing_tables:
        log.info(
            "Optional file %s was not delivered and is skipped", export_name(table)
        )
    return {
        table: f"{input_dir}/{export_name(table)}"
        for table in KNOWN_TABLES
        if table not in missing_tables
    }


def _index_lines(table: str, text_df: DataFrame) -> DataFrame:
    """Index each line by its file, the byte offset of its input ``split`` and its order within that split."""
    indexed = text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        (monotonically_increasing_id() % (1 << _ROW_NUMBER_BITS)).alias("line"),
        col("value").cast("binary").alias("text"),
    )
    return indexed.withColumns({"table_name": lit(table), "stitched": lit(False)})


def _propagate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute the cumulative quote state over an ordered window of text segments.

    On input, ``from_outside`` and ``from_inside`` say whether a segment ends inside quotes for each initial state.
    On output, they cover everything from the start of the window through the current row. A segment preserves the
    state, toggles it or resets it to a constant, so the result is the state at the last reset, inverted once for
    each toggle since.
    """
    from_outside = col("from_outside")
    from_inside = col("from_inside")
    toggle_count = col("flips")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reset_offset = last(
        when(from_outside == from_inside, from_outside.cast("int") - toggle_count),
        ignorenulls=True,
    ).over(running_window)
    cumulative = transitions.withColumn(
        "flips", count_if(from_outside & ~from_inside).over(running_window)
    ).withColumn("fixed", reset_offset)
    ends_inside = {
        name: (coalesce("fixed", lit(initial_state)) + toggle_count) % 2 == 1
        for name, initial_state in (("from_outside", 0), ("from_inside", 1))
    }
    return cumulative.withColumns(ends_inside).drop("flips", "fixed")


def _compute_split_states(lines: DataFrame) -> DataFrame:
    """Return each split's initial quote state and the number of records that end before it and in its whole file."""
    splits = lines.groupBy("file", "split").agg(
        max_by("from_outside", "line").alias("from_outside"),
        max_by("from_inside", "line").alias("from_inside"),
        count_if(~col("from_outside")).alias("ends_from_outside"),
        count_if(~col("from_inside")).alias("ends_from_inside"),
    )
    file_window = Window.partitionBy("file").orderBy("split")
    split_states = _propagate_quote_state(splits, file_window).withColumn(
        "starts_inside", lag("from_outside", 1, False).over(file_window)
    )
    record_count = when(col("starts_inside"), col("ends_from_inside")).otherwise(
        col("ends_from_outside")
    )
    return split_states.select(
        "file",
        "split",
        "starts_inside",
        (F.sum(record_count).over(file_window) - record_count).alias("ended_before"),
        F.sum(record_count).over(Window.partitionBy("file")).alias("ended_in_file"),
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Reassemble multiline records. Splits are evaluated for both initial quote states so they can run in parallel."""
    text = col("text").cast("string")
    split_window = Window.partitionBy("file", "split").orderBy("line")
    transitions = lines.withColumns(
        {
            "from_outside": ~csv.is_complete_record(text),
            "from_inside": ~csv.completes_record(text),
        }
    )
    line_states = _propagate_quote_state(materialize(transitions), split_window)

    ends_record = (
        ~when(col("starts_inside"), col("from_inside")).otherwise(col("from_outside"))
    ).cast("int")
    record_index = (
        col("ended_before") + F.sum(ends_record).over(split_window) - ends_record
    )
    indexed = line_states.join(
        _compute_split_states(line_states), ["file", "split"]
    ).withColumn("record", record_index)

    # An unclosed quote would collect the rest of the file into one record. Emit a lone quote as a placeholder instead.
    fragment = when(
        col("record") < col("ended_in_file"),
        struct("split", "line", text.alias("text")),
    )
    grouped = indexed.groupBy("table_name", "file", "record").agg(
        sort_array(collect_list(fragment)).alias("pieces")
    )
    record_text = (
        when(size("pieces") > 0, array_join("pieces.text", "\n"))
        .otherwise('"')
        .cast("binary")
    )
    records = materialize(
        grouped.withColumn("text", record_text).drop("pieces"), ["table_name"]
    )
    return records.withColumnRenamed("record", "line").withColumns(
        {"split": lit(0), "stitched": lit(True)}
    )


def _drop_blank_records(records: DataFrame) -> DataFrame:
    """Filter out records that are empty lines."""
    return records.filter(~col("text").cast("string").isin("", "\r"))


def _summarise_files(records: DataFrame) -> DataFrame:
    """Return each file's encoding, quoting validity, maximum field count, ``header`` and parsed ``columns``."""
    text = col("text").cast("string")
    files = (
        _drop_blank_records(records)
        .groupBy(*_FILE_KEY)
        .agg(
            # collect_set makes Spark use ObjectHashAggregate, which finds the header without sorting all lines.
            array_min(collect_set(csv.is_utf8(text))).alias("utf8"),
            bool_and(csv.is_complete_record(text)).alias("complete"),
            F.max(csv.count_fields(text)).alias("width"),
            F.min(struct("split", "line", "text")).alias("header"),
        )
    )
    return materialize(
        files.withColumn(
            "columns",
            csv.normalise_names(csv.parse_header_names(_decode_text("header.text"))),
        )
    )


def _decode_text(column: str) -> Column:
    return csv.strip_carriage_return(csv.decode(col(column), col("utf8")))


def _find_empty_files(
    table: str, path: str, text_df: DataFrame, files: DataFrame
) -> DataFrame:
    """Return a row with empty ``columns`` for each export file with no header, or for an empty export directory."""
    paths = [(table, file) for file in text_df.inputFiles() or [path]]
    input_files = create_small_df(
        files.sparkSession, paths, "table_name string, file string"
    )

    def strip_scheme(file: Column) -> Column:
        return regexp_replace(file, r"\A[^:/]+:/+", "")

    empty_files = input_files.join(
        files,
        strip_scheme(input_files["file"]) == strip_scheme(files["file"]),
        "left_anti",
    )
    return empty_files.withColumn("columns", array().cast("array<string>"))


def _parse_exports(
    spark: SparkSession, exports: dict[str, str]
) -> tuple[DataFrame, DataFrame]:
    text_dfs = {
        table: spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
        for table, path in exports.items()
    }
    lines = {table: _index_lines(table, text_df) for table, text_df in text_dfs.items()}
    files = _summarise_files(union_all(lines.values()))
    file_counts = Counter(
        {
            row[:2]: row[2]
            for row in files.groupBy("table_name", "complete").count().collect()
        }
    )
    empty_files = [
        _find_empty_files(table, exports[table], text_df, files)
        for table, text_df in text_dfs.items()
        if file_counts[table, True] + file_counts[table, False]
        < max(1, count_input_files(text_df))
    ]

    records = [
        lines[table].filter(lit(file_counts[table, True] > 0)) for table in exports
    ]
    if multiline_dfs := [
        lines[table] for table in exports if file_counts[table, False]
    ]:
        records.append(
            _assemble_records(
                union_all(multiline_dfs).join(
                    files.filter("NOT complete"), "file", "left_semi"
                )
            )
        )
        files = files.filter("complete").unionByName(_summarise_files(records[-1]))

    is_header = (col("split") == col("header.split")) & (
        col("line") == col("header.line")
    )
    data_records = (
        _drop_blank_records(union_all(records))
        .join(files, _FILE_KEY)
        .filter(~is_header)
    )
    parsed = data_records.select(
        "table_name", "columns", csv.split_fields(_decode_text("text")).alias("fields")
    )
    return union_all([files, *empty_files]), parsed


@contextmanager
def parsed_exports(
    spark: SparkSession, exports: dict[str, str]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the file summaries and data records for the landing step. Use them only inside the ``with`` block.

    Each file has its own header and is decoded as UTF-8 if it is entirely valid UTF-8, otherwise as Latin-1. Headers
    are identified by line number, so every scan must partition the files identically. The minimum partition count is
    therefore pinned, as it would otherwise vary with the number of executors.
    """
    conf_key = "spark.sql.files.minPartitionNum"
    with session_options(
        spark,
        {
            conf_key: spark.conf.get(conf_key, None)
            or str(spark.sparkContext.defaultParallelism)
        },
    ):
        yield _parse_exports(spark, exports)
