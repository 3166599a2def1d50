"""Check the warehouse and the refresh pipeline that loads it."""

import shutil
from dataclasses import replace
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, raise_error

from tenderlake.cli import main
from tenderlake.errors import (
    MissingInputError,
    RefreshFailedError,
    SchemaMismatchError,
    UsageError,
)
from tenderlake.marts.schemas import CUSTOMER_VALUE, GEO_PAYMENTS, MARTS, ORDER_PAYMENTS
from tenderlake.plans import refresh
from tenderlake.plans.recovery import refresh_restart_after_stop
from tenderlake.reports.dashboard import dashboard_refresh
from tenderlake.session import session_options, create_small_df
from tenderlake.sinks import folders
from tenderlake.sinks.jdbc import mirror_table, build_mirror_options
from tenderlake.sinks.warehouse import LoadReport, Warehouse
from tenderlake.sources.lake import open_lake
from tenderlake.sources.manifest import MART_INPUT_COLUMNS
from tests.compare import assert_rows, run_sql_definition, to_tuples
from tests.deliveries import read_accepted_files
from tests.lakes import COLUMNS, make_payment, write_lake


def make_customer_row(customer_unique_id, total=1.0, installments=1, state="AA"):
    return (
        customer_unique_id,
        None,
        state,
        total,
        1,
        total,
        "voucher",
        installments,
        "Regular",
    )


@pytest.fixture
def warehouse(spark, settings):
    new_warehouse = refresh.open_warehouse(spark, settings)
    new_warehouse.create()
    return new_warehouse


def load_customers(warehouse, *rows):
    return warehouse.load(
        CUSTOMER_VALUE, create_small_df(warehouse.spark, rows, CUSTOMER_VALUE.ddl)
    )


def read_stored_customer_ids(warehouse):
    return sorted(
        row.customer_unique_id for row in warehouse.table(CUSTOMER_VALUE).collect()
    )


def test_load_fills_nulls_and_quarantines_negative_integers(warehouse):
    report = load_customers(
        warehouse,
        make_customer_row("refunded", total=-5.0),
        make_customer_row("odd", installments=-1),
    )
    assert report == LoadReport(loaded=1, quarantined=1)
    assert_rows(
        warehouse.table(CUSTOMER_VALUE),
        [("refunded", "", "AA", -5.0, 1, -5.0, "voucher", 1, "Regular")],
    )
    assert warehouse.quarantined(CUSTOMER_VALUE).first().customer_unique_id == "odd"


def test_load_overwrites_table_and_empty_load_preserves_schema(warehouse):
    for customer_unique_id in ("first", "second", "third"):
        load_customers(warehouse, make_customer_row(customer_unique_id))
        assert read_stored_customer_ids(warehouse) == [customer_unique_id]
    assert load_customers(warehouse) == LoadReport(loaded=0, quarantined=0)
    assert read_stored_customer_ids(warehouse) == []
    assert warehouse.table(CUSTOMER_VALUE).dtypes == list(
        CUSTOMER_VALUE.columns.items()
    )


def test_failed_write_leaves_table_unchanged(warehouse, monkeypatch):
    load_customers(warehouse, make_customer_row("kept"))
    original_write = folders.replace_folder

    def failing_write(df, path, partition_by):
        original_write(
            df.withColumn(
                "customer_city", raise_error(lit("disk full")).cast("string")
            ),
            path,
            partition_by,
        )

    monkeypatch.setattr(folders, "replace_folder", failing_write)
    for _ in range(2):
        with pytest.raises(PySparkException, match="disk full"):
            load_customers(warehouse, make_customer_row("lost"))
        assert read_stored_customer_ids(warehouse) == ["kept"]


def test_files_are_sorted_with_non_overlapping_key_ranges(spark, warehouse):
    rows = [
        make_customer_row(f"u{n}", total=float(n * 37 % 101), state="AB"[n % 2])
        for n in range(200)
    ]
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        load_customers(warehouse, *rows)
    files = sorted(
        unquote(urlparse(file).path)
        for file in warehouse.table(CUSTOMER_VALUE).inputFiles()
    )
    keys = [
        key
        for file in files
        for key in to_tuples(
            pq.ParquetFile(file).read().select(CUSTOMER_VALUE.sort_keys)
        )
    ]
    assert len(files) > 1
    assert len(keys) == len(rows)
    assert keys == sorted(keys)


def test_load_rejects_source_or_target_schema_mismatch(spark, warehouse):
    with pytest.raises(SchemaMismatchError, match="lack max_installments"):
        warehouse.load(
            CUSTOMER_VALUE,
            create_small_df(spark, [], CUSTOMER_VALUE.ddl).drop("max_installments"),
        )
    spark.sql(
        f"ALTER TABLE {warehouse.database}.{CUSTOMER_VALUE.name} ADD COLUMN note string"
    )
    with pytest.raises(SchemaMismatchError, match="other columns"):
        load_customers(warehouse)


def test_validation_reports_empty_tables_and_raises_on_missing_tables(spark, warehouse):
    assert_rows(refresh.validate(warehouse), [(mart.name, 0, False) for mart in MARTS])
    spark.sql(f"DROP TABLE {warehouse.database}.{GEO_PAYMENTS.name}")
    with pytest.raises(MissingInputError, match=f"lacks {GEO_PAYMENTS.name}$"):
        refresh.validate(warehouse)


def test_validation_does_not_recreate_dropped_table(spark, warehouse, settings, caplog):
    load_customers(warehouse, make_customer_row("loaded"))
    spark.sql(f"DROP TABLE {warehouse.database}.{CUSTOMER_VALUE.name}")
    tables = spark.catalog.listTables(warehouse.database)
    with pytest.raises(MissingInputError, match=f"lacks {CUSTOMER_VALUE.name}$"):
        refresh.validate(warehouse)
    assert (
        main(
            [
                "validate",
                "--database",
                settings.database,
                "--warehouse-dir",
                settings.warehouse_dir,
            ],
            spark,
        )
        == 1
    )
    assert f"lacks {CUSTOMER_VALUE.name}" in caplog.text
    assert spark.catalog.listTables(warehouse.database) == tables


def test_attach_registers_latest_load_when_database_is_not_in_catalog(
    spark, warehouse, settings
):
    load_customers(warehouse, make_customer_row("earlier"))
    load_customers(warehouse, make_customer_row("latest"))
    warehouse_copy = Warehouse(
        spark, f"{settings.database}_copy", settings.warehouse_dir
    )
    shutil.copytree(
        Path(settings.warehouse_dir, settings.database),
        Path(settings.warehouse_dir, warehouse_copy.database),
    )
    warehouse_copy.attach()
    assert read_stored_customer_ids(warehouse_copy) == ["latest"]


def test_table_with_missing_location_can_be_reloaded(spark, warehouse, tmp_path):
    spark.sql(
        f"ALTER TABLE {warehouse.database}.{CUSTOMER_VALUE.name} SET LOCATION '{tmp_path}/nowhere'"
    )
    warehouse.create()
    load_customers(warehouse, make_customer_row("back"))
    assert read_stored_customer_ids(warehouse) == ["back"]


@pytest.mark.parametrize("lake", ["odd_lake", "empty_lake"])
def test_full_refresh_matches_reference_build_from_accepted_files(
    spark, settings, tmp_path, request, lake
):
    drops_dir = request.getfixturevalue(lake)
    tables = {table: [] for table in MART_INPUT_COLUMNS}
    for (_, table), file in read_accepted_files(drops_dir).items():
        if table in tables:
            tables[table] += [
                tuple(map(record.get, COLUMNS[table].split()))
                for record in file.records
            ]
    expected = to_tuples(
        run_sql_definition(
            "build_finance_marts", write_lake(tmp_path / "plain", **tables)
        )
    )
    assert_rows(
        refresh.finance_full_refresh(spark, drops_dir, settings),
        [(*row, row[2] > 0) for row in expected],
    )


def test_build_reports_all_missing_tables_and_columns(spark, settings, tmp_path):
    create_small_df(spark, [], "order_id string, price string").write.parquet(
        str(tmp_path / "raw_order_items.parquet")
    )
    with pytest.raises(
        MissingInputError,
        match="raw_customers.*raw_orders.*order_items lacks freight_value",
    ):
        refresh.build_finance_marts(spark, str(tmp_path), settings)


def test_failed_stage_is_retried_once_after_delay(monkeypatch):
    delays = []
    outcomes = iter([OSError("first"), "done", OSError("second"), OSError("third")])
    monkeypatch.setattr(refresh.time, "sleep", delays.append)

    def flaky_stage():
        if isinstance(outcome := next(outcomes), Exception):
            raise outcome
        return outcome

    assert refresh.run_stage("build", flaky_stage, 120) == "done"
    with pytest.raises(OSError, match="third"):
        refresh.run_stage("build", flaky_stage, 5)
    assert delays == [120, 5]


def test_marts_are_not_built_after_failed_ingest(spark, settings):
    with pytest.raises(MissingInputError, match="lacks required files"):
        refresh.refresh_from_folder(spark, settings)
    assert not Path(settings.marts_dir).exists()


def test_marts_are_reused_only_by_unfinished_run_with_same_id(
    spark, settings, warehouse, tmp_path, monkeypatch
):
    build_calls = []
    monkeypatch.setattr(refresh, "write_marts", lambda *args: build_calls.append(args))
    monkeypatch.setattr(
        refresh, "read_marts", lambda *_: {ORDER_PAYMENTS: spark.range(0)}
    )
    raw_lake = open_lake(
        spark, write_lake(tmp_path / "raw", order_payments=[make_payment("o1", "5")])
    )

    def fail_run_and_count_builds(run_id):
        with pytest.raises(
            RefreshFailedError, match=f"without reloading {ORDER_PAYMENTS.name}"
        ):
            refresh.rebuild(raw_lake, warehouse, replace(settings, run_id=run_id))
        return len(build_calls)

    assert [
        fail_run_and_count_builds(run_id)
        for run_id in ("monday", "monday", "tuesday", "monday")
    ] == [1, 1, 2, 3]
    monkeypatch.setattr(refresh, "read_marts", lambda *_: {})
    for expected_builds in (3, 4):
        refresh.rebuild(raw_lake, warehouse, replace(settings, run_id="monday"))
        assert len(build_calls) == expected_builds


def test_refresh_resumes_without_input_after_failed_load(
    spark, settings, odd_lake, monkeypatch
):
    def raise_connection_error(*_):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(RefreshFailedError):
        patch.setattr(Warehouse, "load", raise_connection_error)
        refresh.finance_full_refresh(spark, odd_lake, settings)
    assert refresh.finance_full_refresh(spark, settings.input_dir, settings).where(
        "has_rows"
    ).count() == len(MARTS)


def test_restarted_refresh_matches_uninterrupted_refresh(spark, odd_lake, caplog):
    result_df = refresh_restart_after_stop(spark, odd_lake)
    counts_before = {
        table: count
        for table, count, _ in to_tuples(
            run_sql_definition("validate_warehouse_tables", odd_lake, "2025-01-01")
        )
    }
    values_by_table = (
        run_sql_definition("stored_mart_rows", odd_lake)
        .to_pandas()
        .query("loaded")
        .groupby("table_name")["value"]
    )
    assert_rows(
        result_df,
        [
            (table, counts_before[table], len(values), float(sum(values)))
            for table, values in values_by_table
        ],
    )
    assert "Refresh failed without reloading" in caplog.text


def test_restart_loads_only_stale_tables(spark, empty_lake, monkeypatch):
    load_calls, original_load = [], Warehouse.load

    def record_load(warehouse, mart, df):
        load_calls.append(mart)
        return original_load(warehouse, mart, df)

    monkeypatch.setattr(Warehouse, "load", record_load)
    refresh_restart_after_stop(spark, empty_lake)
    assert [load_calls.count(mart) for mart in MARTS] == [2, 2, 2, 2]


def test_restart_reloads_table_when_table_or_mart_changed(spark, warehouse, tmp_path):
    def write_customer_mart(customer_unique_id):
        df = create_small_df(
            spark, [make_customer_row(customer_unique_id)], CUSTOMER_VALUE.ddl
        )
        return {CUSTOMER_VALUE: folders.replace_folder(df, str(tmp_path / "mart"))}

    marts = write_customer_mart("first")
    refresh.load_warehouse(warehouse, marts, "monday")
    for external_load_count in (1, 2):
        for _ in range(external_load_count):
            load_customers(warehouse, make_customer_row("from elsewhere"))
        refresh.load_warehouse(warehouse, marts, "monday")
        assert read_stored_customer_ids(warehouse) == ["first"]
    refresh.load_warehouse(warehouse, write_customer_mart("rebuilt"), "monday")
    assert read_stored_customer_ids(warehouse) == ["rebuilt"]


def test_dashboard_tables_are_overwritten_and_queryable_by_name(
    spark, settings, tmp_path
):
    for payment_type in ("voucher", "debit_card"):
        dashboard_refresh(
            spark,
            write_lake(
                tmp_path / payment_type,
                order_payments=[make_payment("o1", "5", payment_type)],
            ),
            settings,
        )
    database = f"{settings.database}_dashboard"
    assert_rows(
        spark.sql(
            f"SELECT payment_type FROM {database}.finance_payment_method_summary"
        ),
        [("debit_card",)],
    )
    assert_rows(
        spark.sql(f"SELECT label FROM {database}.charts"),
        [("debit_card",), ("No installment",)],
    )


def test_mirror_truncates_remote_tables_and_requires_jdbc_url(settings):
    # The JDBC URL and credentials are dummy values.
    jdbc_settings = replace(
        settings,
        database="finance",
        jdbc_url="jdbc:example://host",
        jdbc_password="made-up",
    )
    options = build_mirror_options(jdbc_settings, "payments")
    assert (options["dbtable"], options["truncate"], options["password"]) == (
        "finance.payments",
        "true",
        "made-up",
    )
    assert "user" not in options
    assert "made-up" not in repr(jdbc_settings)
    with pytest.raises(MissingInputError, match="TENDERLAKE_JDBC_URL"):
        build_mirror_options(settings, "payments")


def test_mirror_rejects_dialects_where_overwrite_would_drop_table(
    spark, settings, monkeypatch
):
    # The JDBC URLs are dummy values; no connection is opened.
    save_calls = []
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer: save_calls.append(writer)
    )
    mirror_table(
        spark.range(1),
        replace(settings, jdbc_url="jdbc:postgresql://host/finance"),
        "payments",
    )
    with pytest.raises(UsageError, match="cannot truncate"):
        mirror_table(
            spark.range(1),
            replace(settings, jdbc_url="jdbc:example://host"),
            "payments",
        )
    assert len(save_calls) == 1
