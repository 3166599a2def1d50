"""Tests for the CLI, its settings and the shared checkpoint directory."""

from dataclasses import asdict
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tenderlake.catalog import QUERIES
from tenderlake.cli import main
from tenderlake.errors import MissingInputError
from tenderlake.settings import ENV_PREFIX, Settings
from tenderlake.sinks.scratch import materialize, get_checkpoint_folder
from tests.compare import assert_rows, run_sql_definition
from tests.deliveries import make_complete_delivery, write_folder
from tests.lakes import as_table, make_payment

# Synthetic delivery with one customer, one order and two payments.
DELIVERY = make_complete_delivery(
    customers=b"Customer Id,Customer Unique Id,Customer City,Customer State\n007,u1,S\xe3o Vale,AA\n",
    orders=b"order-id,customer-id,order-status,order-purchase-timestamp\n01,007,delivered,2025-01-10\n",
    order_payments=(
        b"order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
        b"01,1,credit_card,3,80.5\n01,2,voucher,1,19.5\n"
    ),
    order_items=b"order_id,price,freight_value\n01,90,10\n",
)


@pytest.fixture
def run(spark, tmp_path_factory):
    """Yield a helper that runs a CLI command, asserts success and returns the full output table."""

    def run_command(*arguments):
        output_dir = tmp_path_factory.mktemp("result") / "rows"
        assert main([*arguments, "--output", str(output_dir)], spark) == 0
        return pq.read_table(output_dir)

    yield run_command
    spark.catalog.setCurrentDatabase("default")


def test_stages_run_individually_with_env_settings(run, settings, monkeypatch):
    for name, value in asdict(settings).items():
        monkeypatch.setenv(ENV_PREFIX + name.upper(), str(value or ""))
    write_folder(Path(settings.input_dir), DELIVERY)

    assert run("ingest").num_rows == len(DELIVERY)
    assert run("build")["total_payment_value"].to_pylist() == [100.0] * 4
    assert run("validate")["has_rows"].to_pylist() == [True] * 4
    statement = "SELECT customer_id, customer_city, sum(payment_value) FROM finance_order_payments_mart GROUP BY ALL"
    assert_rows(run("sql", statement), [("007", "São Vale", 100.0)])
    assert_rows(
        run("report", "revenue_by_payment_type"),
        [("credit_card", 80.5), ("voucher", 19.5)],
    )


def test_refresh_accepts_settings_as_cli_options(run, settings):
    write_folder(Path(settings.input_dir), DELIVERY)
    options = [
        f"--{name.replace('_', '-')}={value}"
        for name, value in asdict(settings).items()
        if value is not None
    ]
    assert sorted(
        run("refresh", *options, "--threshold-method=approx")["loaded_rows"].to_pylist()
    ) == [1, 1, 2, 2]


def test_query_runs_by_name_with_typed_parameters(run, odd_lake):
    assert (
        run("query", "top_states_by_value", "limit=3", "--lake-dir", odd_lake).num_rows
        == 3
    )
    result = run("query", "check_required_files", "--input-dir", odd_lake)
    assert_rows(result, run_sql_definition("check_required_files", odd_lake))


def test_nested_parameters_accept_dot_notation(run, odd_lake):
    overrides = ["terms.margin=0.01", "terms.cashback.cost=0"]
    offers = run(
        "query", "personalised_payment_offers", *overrides, "--lake-dir", odd_lake
    )
    assert set(offers["offer"].to_pylist()) == {"cashback"}


def test_update_runs_initial_and_incremental_loads(run, odd_lake, tmp_path):
    command = ["update", "orders", "--lake-dir", odd_lake, "--state-dir", str(tmp_path)]
    assert_rows(run(*command), run(*command, "--since", "2026-01-01"))


def test_daily_delivery_is_merged_into_customer_mart(run, tmp_path):
    lake_args = ["--lake-dir", str(tmp_path / "lake")]
    ingest_args = [
        "ingest",
        "--input-dir",
        write_folder(tmp_path / "input", DELIVERY),
        *lake_args,
        "--load-date",
    ]
    update_args = [
        "update",
        "customers",
        *lake_args,
        "--state-dir",
        str(tmp_path / "kept"),
    ]
    run(*ingest_args, "2026-01-31")
    assert run(*update_args)["total_payment_value"].to_pylist() == [100.0]
    run(*ingest_args, "2026-02-01")
    changes = run(*update_args, "--since", "2026-02-01")
    assert_rows(
        changes.select(["total_payment_value", "total_orders", "change_type"]),
        [(200.0, 1, "update")],
    )


def test_streaming_job_processes_only_new_files(run, tmp_path):
    command = [
        "stream",
        "method-totals",
        "--inbox-dir",
        str(tmp_path),
        "--state-dir",
        str(tmp_path / "state"),
    ]
    (tmp_path / "order_payments").mkdir()
    for count in (1, 2):
        pq.write_table(
            as_table("order_payments", [make_payment("o1", "5")]),
            tmp_path / f"order_payments/{count}.parquet",
        )
        assert_rows(
            run(*command), [("credit_card", "No installment", count, 5.0 * count, 5.0)]
        )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ("build --lake-dir lake", "TENDERLAKE_MARTS_DIR, TENDERLAKE_WAREHOUSE_DIR"),
        ("build --threshold-method fast", "exact or approx"),
        ("query revenue", "no query revenue"),
        ("query top_states_by_value top=3", "it takes: limit"),
        ("query top_states_by_value limit=many", "Cannot read limit"),
        (
            "query state_forecast_backtest held_out=0 --lake-dir lake",
            "at least one month",
        ),
    ],
)
def test_invalid_arguments_log_error_and_return_exit_code_1(
    spark, caplog, arguments, message
):
    assert main(arguments.split(), spark) == 1
    assert message in caplog.text


def test_all_queries_are_listed_and_documented_in_readme(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in QUERIES if name not in listed or f"`{name}`" not in readme
    ] == []


def test_options_override_env_variables():
    environ = {
        "TENDERLAKE_DATABASE": "finance",
        "TENDERLAKE_LAKE_DIR": "/from/env",
        "TENDERLAKE_RETRY_DELAY": "1.5",
    }
    settings = Settings.from_env(environ, lake_dir="/from/option", database=None)
    assert (settings.database, settings.lake_dir, settings.retry_delay) == (
        "finance",
        "/from/option",
        1.5,
    )
    assert (Settings.from_env({}).database, Settings.from_env({}).retry_delay) == (
        "analytics",
        120,
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in file for file in files)


def test_cluster_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(MissingInputError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)
