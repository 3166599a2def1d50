"""Check how many times a refresh scans its data, and that sharing a scan does not change its results."""

import datetime

import pytest

from tenderlake.errors import RefreshFailedError
from tenderlake.marts.build import write_marts
from tenderlake.marts.customers import build_profiles_from_payments, segment_addresses
from tenderlake.marts.payments import build_payment_details
from tenderlake.marts.places import aggregate_by_location, apply_address_weights
from tenderlake.marts.schemas import (
    CUSTOMER_VALUE,
    GEO_PAYMENTS,
    MARTS,
    ORDER_PAYMENTS,
    PAYMENT_METHODS,
)
from tenderlake.plans import refresh
from tenderlake.plans.recovery import refresh_restart_after_stop
from tenderlake.sinks.scratch import materialize
from tenderlake.sinks.warehouse import Warehouse
from tenderlake.sources.lake import open_lake
from tests.compare import assert_rows, run_sql_definition
from tests.lakes import (
    make_customer,
    make_order,
    make_payment,
    write_purchases_lake,
    write_lake,
)
from tests.metrics import measured

PURCHASES = 50


@pytest.fixture(scope="module")
def even_lake(tmp_path_factory):
    """Write a lake with one row per purchase in every table, so the scan count can be derived from rows read."""
    purchases = [(f"u{i}", "AA", "2025-01-10", i, 1) for i in range(PURCHASES)]
    return write_purchases_lake(tmp_path_factory.mktemp("even"), purchases)


@pytest.fixture(scope="module")
def untidy_lake(tmp_path_factory):
    """Write a synthetic lake with null keys and strings, duplicates, an unparseable amount and a payment to quarantine."""
    early_load_date = datetime.date(2024, 12, 1)
    return write_lake(
        tmp_path_factory.mktemp("untidy"),
        customers=[
            *[make_customer("home", "mover", loaded=early_load_date)] * 2,
            make_customer("abroad", "mover", None, None),
            make_customer("guest", None),
            make_customer(None, None, "beta"),
        ],
        orders=[
            make_order("o1", "home", loaded=early_load_date),
            make_order("o2", "abroad"),
            make_order("o3", "guest"),
            make_order("o4", None),
        ]
        * 2,
        order_payments=[
            *[make_payment("o1", "10.10", loaded=early_load_date)] * 2,
            make_payment("o2", "90"),
            make_payment("o3", "500", None, installments="-1"),
            make_payment("o4", "7"),
            make_payment("stray", "abc"),
            make_payment(None, "1000"),
        ],
    )


def test_build_avoids_extra_scan_to_count_payments(spark, even_lake, tmp_path):
    with measured(spark) as metrics:
        write_marts(spark, open_lake(spark, even_lake), str(tmp_path))
    scan_budget = {
        "customers": 1,
        "items": 1,
        "orders": 3,
        "payments": 3,
        "joined payments": 4,
        "addresses": 3,
    }
    assert metrics["rows"] <= PURCHASES * sum(scan_budget.values())


def test_recovery_drill_computes_table_totals_during_validation(spark, untidy_lake):
    result_df = refresh_restart_after_stop(spark, untidy_lake)
    with measured(spark) as metrics:
        assert_rows(
            result_df,
            [
                (ORDER_PAYMENTS.name, 2, 5, 117.2),
                (CUSTOMER_VALUE.name, 1, 2, 110.2),
                (PAYMENT_METHODS.name, 1, 2, 617.2),
                (GEO_PAYMENTS.name, 1, 2, 547.4),
            ],
        )
    assert metrics["rows"] == 0


def test_geo_mart_does_not_reshuffle_addresses_by_customer(spark, untidy_lake, capsys):
    details_df = materialize(build_payment_details(open_lake(spark, untidy_lake)))
    geo_df = GEO_PAYMENTS.conform(
        aggregate_by_location(
            apply_address_weights(
                segment_addresses(build_profiles_from_payments(details_df))
            )
        )
    )
    geo_df.explain()
    plan = capsys.readouterr().out
    # "mover" is high-value only at an address with a null state. "guest" spent more but has no customer_unique_id.
    assert_rows(
        geo_df,
        [("AA", "alpha", 2, 2, 540.4, 108.08, 1), ("AA", "beta", 1, 1, 7.0, 7.0, 0)],
    )
    assert plan.count("Exchange") == 1 and "Window" not in plan


def test_build_summary_does_not_rescan_marts(spark, untidy_lake, settings):
    summary_df = refresh.build_finance_marts(spark, untidy_lake, settings)
    with measured(spark) as metrics:
        assert_rows(summary_df, run_sql_definition("build_finance_marts", untidy_lake))
    assert metrics["rows"] == 0


def test_restarted_build_summary_includes_already_loaded_marts(
    spark, untidy_lake, settings, monkeypatch
):
    original_load = Warehouse.load

    def fail_customer_load(warehouse, mart, *args):
        if mart is CUSTOMER_VALUE:
            raise ConnectionError
        return original_load(warehouse, mart, *args)

    with monkeypatch.context() as patch, pytest.raises(RefreshFailedError):
        patch.setattr(Warehouse, "load", fail_customer_load)
        refresh.build_finance_marts(spark, untidy_lake, settings)
    assert_rows(
        refresh.build_finance_marts(spark, untidy_lake, settings),
        run_sql_definition("build_finance_marts", untidy_lake),
    )


def test_empty_build_reports_zero_totals(spark, empty_lake, settings):
    assert_rows(
        refresh.build_finance_marts(spark, empty_lake, settings),
        [(mart.name, 0, 0, 0.0, 0) for mart in MARTS],
    )
    validation_df = refresh.validate(
        refresh.open_warehouse(spark, settings), with_value=True
    )
    assert [row.value for row in validation_df.collect()] == [0] * len(MARTS)
