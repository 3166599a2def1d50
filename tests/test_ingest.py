"""Tests for CSV ingestion, checked against a reference parser. The malformed files are synthetic."""

import logging
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tenderlake.errors import MalformedFileError, MissingInputError, SchemaMismatchError
from tenderlake.functions.csv_syntax import select_fields
from tenderlake.plans.ingest import (
    REVIEW_COLUMNS,
    csv_review_records,
    ingest_csv_drops,
    land_folder,
    profile_lake,
)
from tenderlake.quality.deliveries import csv_header_drift
from tenderlake.session import session_options
from tenderlake.sources.csv_drops import split_into_blocks, parse_blocks, read_drops
from tenderlake.sources.lake import open_lake, raw_table_path
from tenderlake.sources.manifest import MART_INPUT_COLUMNS
from tests.compare import assert_rows
from tests.deliveries import (
    make_edge_case_csv,
    read_accepted_files,
    read_drop_files,
    parse_reference_csv,
    make_complete_delivery,
    write_drops,
    write_folder,
)
from tests.lakes import write_lake
from tests.metrics import measured

MALFORMED_FILES = {
    "has no header": b"\n\r\n",
    "has colliding column names": b"Order Id,order-id\n1,2\n",
    "has a record with more fields than its header": b'a,b\n1,"2,",3\n',
    "has an unclosed quote": b'a,b\n1,"2\n3,4\n',
}


def assert_landed(lake_dir, table, files):
    """Assert that the raw table contains exactly the records in the files, with nulls for missing columns."""
    actual = pq.read_table(raw_table_path(lake_dir, table))
    assert set(actual.column_names) == {
        column for file in files for column in file.columns
    }
    assert_rows(
        actual,
        [
            tuple(map(record.get, actual.column_names))
            for file in files
            for record in file.records
        ],
    )


def test_complete_drops_are_ingested_losslessly(spark, odd_lake, tmp_path, caplog):
    files = read_accepted_files(odd_lake)
    with caplog.at_level(logging.INFO, "tenderlake"):
        summary_df = ingest_csv_drops(spark, odd_lake, str(tmp_path))

    def profile_file(file):
        null_count = sum(
            value is None for record in file.records for value in record.values()
        )
        return file.encoding, ",".join(file.columns), len(file.records), null_count

    assert_rows(
        summary_df, [(*key, *profile_file(file)) for key, file in files.items()]
    )
    for table in {table for _, table in files}:
        assert_landed(
            tmp_path,
            table,
            [file for (_, name), file in files.items() if name == table],
        )
    assert (
        "for lack of order_payments.csv, order_items.csv, geolocation.csv"
        in caplog.text
    )
    assert "Skipping optional files" in caplog.text


def test_reingesting_drops_overwrites_lake(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    ingest_csv_drops(
        spark,
        write_drops(
            tmp_path / "first", {1: make_complete_delivery(mql=b"mql_id\nm1\n")}
        ),
        lake_dir,
    )
    # A _temporary directory left by an interrupted write must not break the next run.
    Path(raw_table_path(lake_dir, "sellers"), "_temporary").mkdir(parents=True)
    ingest_csv_drops(
        spark,
        write_drops(
            tmp_path / "second", {2: make_complete_delivery(orders=b"order_id\n007\n")}
        ),
        lake_dir,
    )
    assert_rows(pq.read_table(raw_table_path(lake_dir, "orders")), [("007",)])
    assert_rows(pq.read_table(raw_table_path(lake_dir, "mql")), [])


def test_blocks_split_only_at_record_boundaries(spark, odd_lake):
    reviews_df = read_drops(spark, odd_lake).filter("file_name = 'order_reviews.csv'")
    records_df = parse_blocks(
        split_into_blocks(reviews_df, records_per_block=2)
    ).filter("size(fields) > 0")
    assert_rows(
        select_fields(records_df, REVIEW_COLUMNS, "drop_id"),
        csv_review_records(spark, odd_lake).toArrow(),
    )


def test_review_records_preserve_text(spark, odd_lake):
    expected = [
        (drop_id, *map(record.get, REVIEW_COLUMNS))
        for drop_id, files in read_drop_files(odd_lake).items()
        for record in parse_reference_csv(files.get("order_reviews.csv", b"")).records
    ]
    assert_rows(csv_review_records(spark, odd_lake), expected)


def test_long_field_with_escaped_quotes_is_not_truncated(spark, tmp_path):
    comment = 'a "b",\n' * 200_000
    content = 'review_comment\n"' + comment.replace('"', '""') + '"\n'
    records_df = csv_review_records(
        spark, write_drops(tmp_path, {1: {"order_reviews.csv": content.encode()}})
    )
    assert [record.review_comment == comment for record in records_df.collect()] == [
        True
    ]


def test_error_identifies_malformed_review_file(spark, tmp_path):
    drops_dir = write_drops(
        tmp_path, {7: {"order_reviews.csv": MALFORMED_FILES["has an unclosed quote"]}}
    )
    with pytest.raises(
        PySparkException, match="order_reviews.csv of drop 7 has an unclosed quote"
    ):
        csv_review_records(spark, drops_dir).collect()


def test_header_drift_lists_missing_unused_and_renamed_columns(spark, odd_lake):
    expected = []
    for drop_id, files in read_drop_files(odd_lake).items():
        for table, required_columns in MART_INPUT_COLUMNS.items():
            if f"{table}.csv" in files:
                file = parse_reference_csv(files[f"{table}.csv"])
                missing = [
                    column for column in required_columns if column not in file.columns
                ]
                unused = [
                    column for column in file.columns if column not in required_columns
                ]
                renamed_count = sum(
                    name != column for name, column in zip(file.names, file.columns)
                )
                is_valid = not missing and len(set(file.columns)) == len(file.columns)
                expected.append(
                    (
                        drop_id,
                        f"{table}.csv",
                        ",".join(missing),
                        ",".join(unused),
                        renamed_count,
                        is_valid,
                    )
                )
    assert_rows(csv_header_drift(spark, odd_lake), expected)


@pytest.mark.parametrize(
    "query", [ingest_csv_drops, csv_review_records, csv_header_drift]
)
def test_empty_input_returns_no_rows(spark, empty_lake, query):
    assert query(spark, empty_lake).isEmpty()


@pytest.mark.parametrize("split_bytes", ["150", "128m"])
def test_folder_is_ingested_losslessly_regardless_of_split_size(
    spark, tmp_path, split_bytes
):
    parts = {
        f"order_reviews.csv/part {seed}.csv": make_edge_case_csv(seed)
        for seed in range(14)
    }
    input_dir = write_folder(
        tmp_path / "in put",
        make_complete_delivery(orders=make_edge_case_csv(20)) | parts,
    )
    with session_options(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        row_counts = land_folder(spark, input_dir, str(tmp_path))

    review_files = [parse_reference_csv(content) for content in parts.values()]
    assert {file.encoding for file in review_files} == {"utf-8", "latin1"}
    assert_landed(tmp_path, "order_reviews", review_files)
    assert_landed(tmp_path, "orders", [parse_reference_csv(make_edge_case_csv(20))])
    assert row_counts["order_reviews"] == sum(
        len(file.records) for file in review_files
    )
    assert "mql" not in row_counts


@pytest.mark.parametrize(
    ("notes", "scans"), [([b"plain"], 2), ([b'"a\nb"'], 2), ([b"plain", b'"a\nb"'], 3)]
)
def test_export_is_scanned_twice_unless_it_mixes_single_line_and_multiline_files(
    spark, tmp_path, notes, scans
):
    parts = {
        f"orders.csv/{i}.csv": b"id,note\n" + b"1,x\n" * 20_000 + b"2," + note
        for i, note in enumerate(notes)
    }
    other_files = {
        name: content
        for name, content in make_complete_delivery().items()
        if name != "orders.csv"
    }
    with measured(spark) as metrics:
        row_counts = land_folder(
            spark, write_folder(tmp_path / "input", other_files | parts), str(tmp_path)
        )
    assert row_counts["orders"] == 20_001 * len(notes)
    assert metrics["text"] / sum(map(len, parts.values())) == pytest.approx(
        scans, abs=0.1
    )


def test_rejects_headerless_files_exceeding_column_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tenderlake.sinks.landing.MAX_COLUMNS", 30)
    parts = {f"mql.csv/{i}.csv": b"m%d,day %d\n" % (i, i) for i in range(20)}
    with pytest.raises(MalformedFileError, match="start with data"):
        land_folder(
            spark,
            write_folder(tmp_path / "input", make_complete_delivery() | parts),
            str(tmp_path),
        )


def test_profile_measures_string_length_in_code_points(spark, tmp_path):
    input_dir = write_folder(
        tmp_path / "input",
        make_complete_delivery(orders="Id,Note\n007,NA\n8,\U0001f600 \n".encode()),
    )
    land_folder(spark, input_dir, str(tmp_path))
    profile_df = profile_lake(spark, str(tmp_path), ["orders"])
    assert_rows(profile_df, [("orders", "id", 2, 0, 4), ("orders", "note", 2, 1, 2)])


def test_daily_load_overwrites_only_its_own_partition(spark, tmp_path):
    lake_dir = str(tmp_path / "lake")
    monday = date(2025, 1, 6)
    tuesday = date(2025, 1, 7)
    loads = [
        (monday, b"order_id\n1\n"),
        (tuesday, b"order_id\nwrong\n"),
        (tuesday, b"note,order_id\nrush,2\n"),
    ]
    for i, (load_date, orders) in enumerate(loads):
        land_folder(
            spark,
            write_folder(tmp_path / str(i), make_complete_delivery(orders=orders)),
            lake_dir,
            load_date,
        )
    orders = open_lake(spark, lake_dir)["orders"].select(
        "order_id", "note", "load_date"
    )
    assert_rows(orders, [("1", None, monday), ("2", "rush", tuesday)])


def test_rejects_partitioned_load_into_unpartitioned_table(spark, tmp_path):
    with pytest.raises(SchemaMismatchError, match="not stored by load date"):
        land_folder(
            spark,
            write_folder(tmp_path / "input", make_complete_delivery()),
            write_lake(tmp_path),
            date(2025, 1, 6),
        )


def test_error_lists_all_missing_required_files(spark, tmp_path):
    input_dir = write_folder(
        tmp_path / "input",
        {"customers.csv": b"id\n", "Orders.csv": b"id\n", "mql.csv": b"id\n"},
    )
    with pytest.raises(
        MissingInputError,
        match="orders.csv, order_payments.csv, order_items.csv, geolocation.csv",
    ):
        land_folder(spark, input_dir, str(tmp_path / "lake"))
    assert not (tmp_path / "lake").exists()


@pytest.mark.parametrize("source", ["folder", "drops"])
def test_malformed_files_are_reported_and_nothing_is_written(spark, tmp_path, source):
    defects = dict(zip(MART_INPUT_COLUMNS, MALFORMED_FILES))
    files = make_complete_delivery(
        mql=b"", **{table: MALFORMED_FILES[defect] for table, defect in defects.items()}
    )
    lake_dir = str(tmp_path / "lake")
    with pytest.raises(MalformedFileError) as exc_info:
        if source == "folder":
            land_folder(spark, write_folder(tmp_path / "input", files), lake_dir)
        else:
            ingest_csv_drops(
                spark, write_drops(tmp_path / "input", {3: files}), lake_dir
            )

    message = str(exc_info.value).replace(" of drop 3", "")
    for table, defect in {**defects, "mql": "has no header"}.items():
        assert f"{table}.csv {defect}" in message
    assert not Path(lake_dir).exists()
