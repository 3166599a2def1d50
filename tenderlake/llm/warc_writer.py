"""Write pages to WARC archives, deduplicating payloads with revisit records."""

from __future__ import annotations

import datetime
import uuid
from collections.abc import Iterator
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, length, sha2, when

from tenderlake.functions.values import text
from tenderlake.llm.batches import (
    Columns,
    resolve_filesystem,
    map_batches,
    slice_batches,
)
from tenderlake.llm.columns import with_columns_evaluated_once, sanitise_text
from tenderlake.llm.membership import first_per_key, split_by_bloom_filter
from tenderlake.llm.warc_format import encode_gzip_member
from tenderlake.operators.joins import skew_join, union_all
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.storage import StoragePath

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_ESCAPES = {code: quote(chr(code)) for code in range(ord(" ") + 1)}


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return one row per page. Revisits have ``refers_to`` instead of ``payload``. Unique payloads are not shuffled."""
    url = when(isnotnull("url"), sanitise_text("url")).alias("url")
    records = pages.select(
        col("page_id").cast("long"), url, text("html").cast("binary").alias("payload")
    )
    records = with_columns_evaluated_once(
        records, digest=sha2("payload", 256), size=length("payload")
    )
    records = records.withColumn(
        "shareable", when(col("size") >= min_revisit_bytes, col("digest"))
    )

    headers = materialize(records.drop("payload").filter(isnotnull("shareable")))
    duplicate_digests = headers.groupBy("shareable").count().filter("count > 1")
    canonical_headers = materialize(
        first_per_key(headers, "shareable", "page_id", "url").join(
            duplicate_digests, "shareable", "left_semi"
        )
    )
    revisit_targets = canonical_headers.withColumn("refers_to", col("page_id"))
    duplicates = skew_join(
        headers, revisit_targets.select("shareable", "refers_to"), "shareable", "inner"
    ).select(*revisit_targets.columns)

    duplicate_candidates, unique_records = split_by_bloom_filter(
        records, canonical_headers, "shareable"
    )
    return union_all(
        [
            unique_records,
            first_per_key(duplicate_candidates, "shareable", "page_id", "url"),
            duplicates.exceptAll(revisit_targets),
        ]
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_record(
    row: dict, output_uri: str, record_position: str, warc_date: str
) -> bytes:
    """Encode a gzipped record. Revisit targets get their ID from the payload digest, so any task can refer to them."""
    is_revisit = row["payload"] is None
    response_id = _record_id(f"{output_uri}#{row['shareable'] or record_position}")
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            _record_id(f"{output_uri}#{record_position}") if is_revisit else response_id
        ),
        "WARC-Date": warc_date,
        "WARC-Target-URI": row["url"] and row["url"].translate(_URL_ESCAPES),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD
        fields["WARC-Refers-To"] = response_id
        fields["WARC-Refers-To-Page-ID"] = row["refers_to"]
    return encode_gzip_member(
        fields, _HTTP_HEAD % row["size"] + (row["payload"] or b"")
    )


def write_warc(pages: DataFrame, output_dir: str, min_revisit_bytes: int = 100) -> int:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new shared directory and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest ID (nulls last)
    becomes the response, and all other rows, including duplicates of that page, become revisits. Null HTML is written
    as an empty payload, a null ID or URL is omitted from the header, and spaces and control characters in URLs are
    percent-encoded.

    Each task writes a hidden temporary file and then renames it using its partition ID, so a retried task overwrites
    its own archive and a failed task leaves no partial archive.
    """
    output_path = StoragePath(pages.sparkSession, output_dir)
    if output_path.names():
        raise FileExistsError(f"{output_dir} is not empty")
    output_path.make_folder()
    output_uri = output_path.uri()
    warc_date = datetime.datetime.now(datetime.timezone.utc).strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches, "payload")
        )
        if (first_row := next(rows, None)) is None:
            return
        fs, path = resolve_filesystem(output_uri)
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path, buffer_size=1024 * 1024) as archive:
            for count, row in enumerate(chain([first_row], rows), 1):
                archive.write(
                    _encode_record(row, output_uri, f"{file_name}/{count}", warc_date)
                )
        fs.move(temp_path, f"{path}/{file_name}")
        yield ([count],)

    record_counts = map_batches(
        _plan_records(pages, min_revisit_bytes), write_archive, "records long"
    )
    return record_counts.agg(F.sum("records")).first()[0] or 0
