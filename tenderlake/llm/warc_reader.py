"""Fault-tolerant WARC reader: recovers every valid record and logs all remaining byte ranges as corrupt."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    least,
    lit,
    min_by,
    sequence,
)

from tenderlake.llm.batches import SLICE_BYTES, Columns, resolve_filesystem, map_batches
from tenderlake.llm.membership import first_per_key, split_by_bloom_filter
from tenderlake.llm.warc_format import WarcArchive, Gap, WarcRecord
from tenderlake.operators.joins import skew_join
from tenderlake.sinks.scratch import materialize

_COLUMNS = {
    "file": "string",
    "start": "long",
    "end": "long",
    "problem": "string",
    "record_type": "string",
    "url": "string",
    "page_id": "string",
    "refers_to": "string",
    "stated_bytes": "string",
    "stated_digest": "string",
    "fields": "map<string, string>",
    "payload": "binary",
}
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "page_id": "warc-page-id",
    "refers_to": "warc-refers-to-page-id",
    "stated_digest": "warc-payload-digest",
}
_HTTP_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*([0-9]+)")
# Estimated size of a row, excluding its payload.
_ROW_BYTES = 1024


def _recover_split_records(
    split: dict, max_record_bytes: int
) -> Iterator[WarcRecord | Gap]:
    fs, path = resolve_filesystem(split["file"])
    with fs.open_input_file(path) as file:
        yield from WarcArchive(file, max_record_bytes).salvage(
            split["start"], split["end"]
        )


def _to_row(file: str, entry: WarcRecord | Gap) -> dict:
    row = {"file": file, "start": entry.start, "end": entry.end}
    if isinstance(entry, Gap):
        return row | {"problem": entry.problem}
    http_headers, payload = entry.head_and_payload()
    length_match = _HTTP_LENGTH.search(http_headers)
    row |= {column: entry.fields.get(field) for column, field in _FIELD_COLUMNS.items()}
    row |= {
        "stated_bytes": length_match and length_match[1].decode(),
        "fields": list(entry.fields.items()),
    }
    return row if row["record_type"] == "revisit" else row | {"payload": payload}


def _repartition_splits(splits: DataFrame) -> DataFrame:
    return splits.repartitionByRange(max(1, splits.count()), "file", "start")


def _plan_splits(
    spark: SparkSession, input_dir: str, split_bytes: int, max_record_bytes: int
) -> DataFrame:
    """Plan input splits (``file``, ``start``, ``end``), each starting where the records of earlier splits end.

    A task starting mid-record would report the rest of that record as corrupt, or parse a nested archive as top-level
    records. To avoid this, every split of a file except the last is pre-scanned for the end offset of its last record.
    """

    def scan_end_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            end_offsets = [
                max(
                    entry.end
                    for entry in _recover_split_records(split, max_record_bytes)
                )
                for split in batch.to_pylist()
            ]
            yield batch["file"], batch["end"], end_offsets

    files = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    start_offsets = explode(
        sequence(lit(0), col("length") - 1, lit(split_bytes))
    ).alias("start")
    splits = files.filter("length > 0").select(
        col("path").alias("file"), "length", start_offsets
    )
    splits = splits.withColumn("end", least(col("start") + split_bytes, "length"))
    end_offsets = map_batches(
        _repartition_splits(splits.filter("end < length")),
        scan_end_offsets,
        "file string, start long, reach long",
    )
    max_end_offset = F.max("reach").over(Window.partitionBy("file").orderBy("start"))
    aligned_splits = splits.join(end_offsets, ["file", "start"], "left").withColumn(
        "start", greatest("start", max_end_offset)
    )
    return _repartition_splits(
        materialize(aligned_splits.select("file", "start", "end"))
    )


def read_warc(
    spark: SparkSession,
    input_dir: str,
    split_bytes: int = 2 * 1024**3,
    max_record_bytes: int = 512 * 1024**2,
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``input_dir`` into one row per record or corrupt byte range.

    Every byte of a ``file`` is covered by some row's ``start`` and ``end``. A corrupt range has only a ``problem``.
    A record has passed gzip member, header, length and block digest validation, and has its ``record_type``, ``url``,
    ``page_id``, ``refers_to``, all header ``fields``, its ``payload`` unless it is a revisit, and the payload's
    ``stated_bytes`` and ``stated_digest``. Missing header values are null, and empty files produce no rows.

    Files larger than ``split_bytes`` are split across tasks, at the cost of being read twice.
    """

    def read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows, buffered_bytes = [], 0
        for split in (split for batch in batches for split in batch.to_pylist()):
            for entry in _recover_split_records(split, max_record_bytes):
                rows.append(_to_row(split["file"], entry))
                buffered_bytes += _ROW_BYTES + len(rows[-1].get("payload", b""))
                if buffered_bytes >= SLICE_BYTES:
                    yield [[row.get(column) for row in rows] for column in _COLUMNS]
                    rows, buffered_bytes = [], 0
        yield [[row.get(column) for row in rows] for column in _COLUMNS]

    schema = ", ".join(f"{name} {data_type}" for name, data_type in _COLUMNS.items())
    entries = map_batches(
        _plan_splits(spark, input_dir, split_bytes, max_record_bytes),
        read_archives,
        schema,
    )
    return entries.withColumns(
        {
            name: col(name).try_cast("long")
            for name in ("page_id", "refers_to", "stated_bytes")
        }
    )


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return the ``file``, ``start``, ``end`` and first ``problem`` of each corrupt range, merged across splits."""
    file_window = Window.partitionBy("file").orderBy("start")
    return (
        entries.filter(isnotnull("problem"))
        .withColumn("is_apart", col("start") > lag("end").over(file_window))
        .withColumn("gap", count_if("is_apart").over(file_window))
        .groupBy("file", "gap")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            min_by("problem", "start").alias("problem"),
        )
        .drop("gap")
    )


def resolve_revisits(entries: DataFrame) -> DataFrame:
    """Return valid records, filling each revisit's ``payload`` from its response, or null if that is missing."""
    records = materialize(entries.filter(isnull("problem")))
    is_revisit = col("record_type") == "revisit"
    revisits = records.filter(is_revisit).drop("payload")
    non_revisits = records.filter(~is_revisit)
    candidate_payloads, _ = split_by_bloom_filter(
        non_revisits.select("stated_digest", "payload"), revisits, "stated_digest"
    )
    return non_revisits.unionByName(
        skew_join(
            revisits,
            first_per_key(candidate_payloads, "stated_digest"),
            "stated_digest",
        )
    )
