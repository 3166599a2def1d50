"""Tests for the four marts, using a lake small enough to verify by hand."""

from datetime import date

import pytest

from tenderlake.errors import MissingInputError
from tenderlake.marts.build import read_marts, write_marts
from tenderlake.marts.cleaning import clean_customers, clean_orders
from tenderlake.marts.customers import customer_value_mart
from tenderlake.marts.payments import (
    order_payments_mart,
    payment_base,
    payment_method_summary,
)
from tenderlake.marts.places import geo_payment_summary, geo_payment_summary_corrected
from tenderlake.marts.schemas import (
    CUSTOMER_VALUE,
    GEO_PAYMENTS,
    ORDER_PAYMENTS,
    PAYMENT_METHODS,
)
from tenderlake.reports.methods import revenue_by_payment_type
from tenderlake.reports.stored import get_available_reports
from tenderlake.session import session_options
from tenderlake.sources.lake import open_lake
from tests.compare import LARGE_DATA_OPTIONS, assert_rows, run_sql_definition
from tests.lakes import make_customer, make_item, make_order, make_payment, write_lake
from tests.metrics import measured


@pytest.fixture(scope="module")
def lake(tmp_path_factory):
    """Write a lake covering a customer with two addresses, a payment type tie, and null or unmatched join keys."""
    return write_lake(
        tmp_path_factory.mktemp("small"),
        customers=[
            make_customer("home", "mover", "alpha"),
            make_customer("away", "mover", "beta"),
            make_customer("away", "mover", "gamma"),
            make_customer("only", "stayer", "alpha"),
            make_customer(None, None, "alpha"),
        ],
        orders=[
            make_order("o1", "home", "2025-01-31T23:00:00-03:00"),
            make_order("o1", "home", "not-a-date"),
            make_order("o2", "away", "not-a-date"),
            make_order("o3", "only"),
            make_order("o4", None),
            make_order("o5", "nobody"),
        ],
        order_payments=[
            make_payment("o1", "50", installments="3"),
            make_payment("o1", "50", installments="3"),
            make_payment("o2", "20", "voucher"),
            make_payment("o3", "15", "voucher"),
            make_payment("o3", "15", "debit_card", sequential="2"),
            make_payment("o4", "7"),
            make_payment("o5", "abc"),
            make_payment("stray", "-5"),
            make_payment(None, "1000"),
        ],
        order_items=[
            make_item("o1", "30", "5"),
            make_item("o1", "10", "5"),
            make_item(None, "99"),
        ],
    )


def test_deduplication_keeps_smallest_row_and_valid_timestamp(spark, lake):
    assert_rows(
        clean_customers(spark, lake).filter("customer_id = 'away'"),
        [("away", "mover", "beta", "AA")],
    )
    assert (
        clean_orders(spark, lake)
        .filter("order_id = 'o1' AND order_purchase_timestamp IS NOT NULL")
        .count()
        == 1
    )


def test_payment_mart_keeps_duplicate_and_unmatched_payments(spark, lake, tmp_path):
    order_payments_mart(spark, lake, str(tmp_path))
    mart_df = spark.read.parquet(str(tmp_path / ORDER_PAYMENTS.name))
    columns = [
        "order_id",
        "customer_id",
        "customer_unique_id",
        "order_purchase_date",
        "order_purchase_month",
        "price",
    ]
    assert_rows(
        mart_df.select(*columns, "total_order_value", "high_value_order_flag"),
        [
            *[("o1", "home", "mover", date(2025, 2, 1), "2025-02", 40.0, 50.0, 1)] * 2,
            ("o2", "away", "mover", date(1970, 1, 1), "unknown", 0.0, 0.0, 0),
            *[("o3", "only", "stayer", date(2025, 1, 10), "2025-01", 0.0, 0.0, 0)] * 2,
            ("o4", "", "", date(2025, 1, 10), "2025-01", 0.0, 0.0, 0),
            ("o5", "nobody", None, date(2025, 1, 10), "2025-01", 0.0, 0.0, 0),
            ("stray", None, None, date(1970, 1, 1), "unknown", 0.0, 0.0, 0),
        ],
    )


def test_customer_mart_has_one_row_per_address_and_one_preferred_type_per_customer(
    spark, lake
):
    assert_rows(
        customer_value_mart(spark, lake),
        [
            ("mover", "alpha", "AA", 100.0, 1, 50.0, "credit_card", 3, "High Value"),
            ("mover", "beta", "AA", 20.0, 1, 20.0, "credit_card", 1, "Regular"),
            ("stayer", "alpha", "AA", 30.0, 1, 15.0, "debit_card", 1, "Regular"),
        ],
    )


def test_method_summary_counts_distinct_orders_and_all_high_value_payments(spark, lake):
    assert_rows(
        payment_method_summary(spark, lake),
        [
            ("credit_card", "2-3 installments", 1, 100.0, 50.0, 2),
            ("credit_card", "No installment", 3, 2.0, 2 / 3, 0),
            ("debit_card", "No installment", 1, 15.0, 15.0, 0),
            ("voucher", "No installment", 2, 35.0, 17.5, 0),
        ],
    )


def test_geo_summary_weights_by_address_count_unless_corrected(spark, lake):
    assert_rows(
        geo_payment_summary(spark, lake),
        [("AA", "alpha", 3, 3, 237.0, 237 / 7, 1), ("AA", "beta", 1, 1, 40.0, 20.0, 1)],
    )
    assert_rows(
        geo_payment_summary_corrected(spark, lake),
        [("AA", "alpha", 3, 3, 137.0, 137 / 5, 1), ("AA", "beta", 1, 1, 20.0, 20.0, 1)],
    )


@pytest.fixture(scope="module")
def stored_marts(spark, odd_lake, tmp_path_factory):
    marts_dir = str(tmp_path_factory.mktemp("marts"))
    write_marts(spark, open_lake(spark, odd_lake), marts_dir)
    return read_marts(spark, marts_dir)


def test_marts_built_together_match_sql_definitions(stored_marts, odd_lake):
    for mart, df in stored_marts.items():
        assert_rows(
            df, run_sql_definition(mart.name.removeprefix("finance_"), odd_lake)
        )


def test_reports_from_stored_marts_match_sql_definitions(stored_marts, odd_lake):
    for name, report in get_available_reports(stored_marts).items():
        assert_rows(report(), run_sql_definition(name, odd_lake))


def test_all_marts_reuse_payment_mart_joins(spark, data_dir, tmp_path):
    lake_dir = str(data_dir / "sf0.01")
    with session_options(spark, LARGE_DATA_OPTIONS):
        with measured(spark) as payment_mart_metrics:
            order_payments_mart(spark, lake_dir)
        with measured(spark) as all_marts_metrics:
            write_marts(spark, open_lake(spark, lake_dir), str(tmp_path))
    assert all_marts_metrics["shuffled"] < 1.6 * payment_mart_metrics["shuffled"]


def test_read_rejects_incomplete_marts(spark, tmp_path):
    (tmp_path / ORDER_PAYMENTS.name).mkdir()
    with pytest.raises(
        MissingInputError,
        match=f"no complete {ORDER_PAYMENTS.name}, {CUSTOMER_VALUE.name}",
    ):
        read_marts(spark, str(tmp_path))


def test_summaries_preserve_cents_for_amounts_beyond_double_precision(spark, tmp_path):
    payments = [
        make_payment("o1", "9999999999999999.99"),
        make_payment("o1", "-9999999999999999.98"),
    ] * 12
    lake_dir = write_lake(
        tmp_path,
        customers=[make_customer("c1", "u1")],
        orders=[make_order("o1", "c1")],
        order_payments=payments,
    )
    write_marts(spark, open_lake(spark, lake_dir), str(tmp_path / "marts"))
    marts = read_marts(spark, str(tmp_path / "marts"))
    for summary in (CUSTOMER_VALUE, PAYMENT_METHODS, GEO_PAYMENTS):
        assert marts[summary].first().total_payment_value == 0.12


def test_typed_and_string_columns_are_cleaned_identically(spark, lake, tmp_path):
    types = {
        "payment_value": "double",
        "payment_installments": "bigint",
        "price": "double",
    }
    raw = open_lake(spark, lake)
    for table in ("customers", "orders", "order_payments", "order_items"):
        df = raw[table]
        typed_df = df.withColumns(
            {
                name: df[name].try_cast(types[name])
                for name in df.columns
                if name in types
            }
        )
        typed_df.write.parquet(str(tmp_path / f"raw_{table}.parquet"))
    assert_rows(
        payment_base(spark, str(tmp_path)), run_sql_definition("payment_base", lake)
    )


def test_report_uses_column_pruning_and_predicate_pushdown(spark, lake, capsys):
    revenue_by_payment_type(spark, lake).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "ReadSchema: struct<order_id:string,payment_type:string,payment_value:string>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(order_id), Not(EqualTo(order_id,))]" in plan
    assert "Join" not in plan
