"""Tests for lossless WARC round trips and recovery of intact records from corrupt files. All corruption is synthetic."""

import base64
import gzip
import hashlib
import random
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest

from tenderlake.llm.__main__ import main
from tenderlake.llm.warc_format import WarcArchive, Gap, WarcRecord, encode_gzip_member
from tenderlake.llm.warc_reader import get_quarantined_gaps, read_warc, resolve_revisits
from tenderlake.llm.warc_writer import write_warc
from tests.compare import assert_rows, run_sql_definition
from tests.llm.corpus import generate_text, table

PAGE_SCHEMA = "page_id long, url string, html string"


def member(number, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Page-ID": number,
    }
    return encode_gzip_member(fields, block or generate_text(number, 60).encode())


def plain(number, block=None):
    return gzip.decompress(member(number, block))


def flip_bit(content, offset):
    return content[:offset] + bytes([content[offset] ^ 0x10]) + content[offset:][1:]


def salvage_records(content, max_record_bytes=10**6):
    return list(
        WarcArchive(pa.BufferReader(content), max_record_bytes).salvage(0, len(content))
    )


def test_edge_case_pages_round_trip_with_payload_deduplication(spark, tmp_path):
    duplicate_html = "é" * 50
    short_html = "x" * 99
    long_html = generate_text("long", 300_000)
    embedded_record = "\r\n\r\n" + plain(99).decode()
    rows = [
        (7, "u7", duplicate_html),
        (3, "u3", duplicate_html),
        (3, "u3", duplicate_html),
        (None, "u", duplicate_html),
        (4, None, short_html),
    ]
    rows += [
        (5, "", short_html),
        (6, "a b\r\nWARC-Type: x", None),
        (8, "ü" * 20_000, ""),
    ]
    rows += [(9, "u9", long_html), (10, "u10", embedded_record)]
    archive_dir = str(tmp_path / "my archives")
    assert write_warc(table(spark, rows, PAGE_SCHEMA), archive_dir) == len(rows)

    records = resolve_revisits(read_warc(spark, archive_dir)).toArrow()
    escaped_urls = {"a b\r\nWARC-Type: x": "a%20b%0D%0AWARC-Type:%20x"}
    expected = [
        (page_id, escaped_urls.get(url, url), (html or "").encode())
        for page_id, url, html in rows
    ]
    assert_rows(records.select(["page_id", "url", "payload"]), expected)
    records_by_id = {
        dict(row["fields"])["warc-record-id"]: row for row in records.to_pylist()
    }
    revisits = [
        row for row in records_by_id.values() if row["record_type"] == "revisit"
    ]
    assert_rows(
        [(row["page_id"], row["refers_to"]) for row in revisits],
        [(7, 3), (3, 3), (None, 3)],
    )
    assert all(
        records_by_id[dict(row["fields"])["warc-refers-to"]]["record_type"]
        == "response"
        for row in revisits
    )
    assert len(records_by_id) == len(rows) and all(
        row["stated_bytes"] == len(row["payload"]) for row in records_by_id.values()
    )
    with pytest.raises(FileExistsError):
        write_warc(table(spark, rows, PAGE_SCHEMA), archive_dir)


def test_empty_input_returns_no_records(spark, tmp_path):
    assert write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path)) == 0
    (tmp_path / "empty.warc").touch()
    assert read_warc(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (flip_bit(member(1), -6), "corrupt gzip member"),
        (gzip.compress(b"not a record"), "no version line"),
        (b"noise \x1f\x8b\x08 WARC/1.0\r\n noise", "no version line"),
        (flip_bit(plain(1), -20), "digest mismatch"),
        (plain(1)[:-50], "wrong length"),
        (plain(1)[:50], "malformed header"),
        (
            plain(1).replace(b"Content-Length: ", b"Content-Length: -"),
            "malformed header",
        ),
        (member(1, bytes(2 * 10**6)), "record too large"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
@pytest.mark.parametrize("frame", [member, plain])
def test_corrupt_record_yields_one_gap_between_valid_records(frame, damaged, problem):
    before, gap, after = salvage_records(frame(0) + damaged + frame(2))
    assert (before.fields["warc-page-id"], after.fields["warc-page-id"]) == ("0", "2")
    assert gap == Gap(len(frame(0)), len(frame(0) + damaged), problem)


@pytest.mark.parametrize("frame", [member, plain])
def test_recovers_intact_records_and_accounts_for_all_bytes_after_random_truncation(
    frame,
):
    for rng in map(random.Random, range(60)):
        chunks, corrupt_ids = [frame(page_id) for page_id in range(12)], rng.sample(
            range(12), 4
        )
        for page_id in corrupt_ids:
            chunks[page_id] = chunks[page_id][
                : rng.randrange(len(chunks[page_id]) - 8)
            ] + rng.randbytes(page_id)
        entries = salvage_records(b"".join(chunks))
        recovered_ids = [
            int(entry.fields["warc-page-id"])
            for entry in entries
            if isinstance(entry, WarcRecord)
        ]
        assert recovered_ids == [
            page_id for page_id in range(12) if page_id not in corrupt_ids
        ]
        assert [0, *(entry.end for entry in entries)] == [
            *(entry.start for entry in entries),
            sum(map(len, chunks)),
        ]


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    record = b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Record-ID: <urn:a>\r\nNote: two\r\n\tlines\r\n"
    record += (
        b"WARC-Block-Digest: sha1:"
        + digest
        + b"\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n"
    )
    entries = salvage_records(gzip.compress(record * 2))
    assert [(entry.fields["note"], entry.block) for entry in entries] == [
        ("two lines", b"body")
    ] * 2


@pytest.mark.parametrize("split_bytes", [700, 10**9])
def test_records_and_gaps_are_independent_of_split_size(spark, tmp_path, split_bytes):
    nested_archive = plain(1, b"".join(map(plain, range(100, 104))))
    chunks = [member(0), nested_archive, bytes(1500), member(3), member(4)[:-9]]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(chunks))
    byte_ranges = list(pairwise(accumulate(map(len, chunks), initial=0)))

    warc_df = read_warc(spark, str(tmp_path), split_bytes)
    assert_rows(
        warc_df.filter("problem IS NULL").select("page_id", "start", "end"),
        [(n, *byte_ranges[n]) for n in (0, 1, 3)],
    )
    expected_gaps = [
        (*byte_ranges[2], "no version line"),
        (*byte_ranges[4], "truncated gzip member"),
    ]
    assert_rows(get_quarantined_gaps(warc_df).drop("file"), expected_gaps)


def test_cli_round_trip_of_sample_crawl_matches_sql_definition(
    spark, data_dir, tmp_path
):
    corpus_dir = str(data_dir / "sf0.01")
    output_dir = str(tmp_path / "result")
    main(["warc_round_trip", corpus_dir, output_dir])
    assert_rows(
        spark.read.parquet(output_dir),
        run_sql_definition("warc_round_trip", corpus_dir),
    )
