"""Check audit side outputs and reconciliation failure conditions. The invalid values are synthetic."""

import json
from datetime import date

import pytest
from pyspark.sql import Row

from tenderlake.errors import ReconciliationError
from tenderlake.quality.audits import raw_key_audit, raw_value_audit
from tenderlake.quality.reconciliation import (
    TOTAL_COLUMNS,
    check_totals,
    month_close_restatement,
    net_revenue_bridge,
)
from tests.compare import assert_rows
from tests.lakes import make_customer, make_item, make_order, make_payment, write_lake


def test_unparseable_values_are_quarantined_with_raw_rows(spark, tmp_path):
    payments = [
        make_payment("o1", "12,50", installments="3x"),
        make_payment("o2", None),
        make_payment("o3", "-1"),
    ]
    raw_value_audit(
        spark, write_lake(tmp_path / "lake", order_payments=payments), str(tmp_path)
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "unreadable_values"))
    assert_rows(
        quarantine_df.select("table_name", "column_name", "value"),
        [
            ("raw_order_payments", "payment_value", "12,50"),
            ("raw_order_payments", "payment_installments", "3x"),
        ],
    )
    assert {json.loads(row.raw_row)["order_id"] for row in quarantine_df.collect()} == {
        "o1"
    }


def test_key_violations_are_written_with_check_name(spark, tmp_path):
    lake = write_lake(
        tmp_path / "lake",
        customers=[make_customer("c1", "u1"), make_customer("c1", "u2")],
        orders=[make_order("o1", "c1"), make_order("o2", "nobody")],
        order_payments=[
            make_payment("o1", "5"),
            make_payment("o1", "6", sequential="1.0"),
        ],
        order_items=[make_item("o9", "5")] * 2,
    )
    raw_key_audit(spark, lake, str(tmp_path))
    assert_rows(
        spark.read.parquet(str(tmp_path / "offending_keys")),
        [
            ("c1", "customer_ids_conflicting", 1),
            ("o1", "payments_repeated", 1),
            ("o2", "orders_without_customer", 1),
            ("o2", "orders_without_payment", 1),
            ("o9", "items_without_order", 2),
        ],
    )


def test_mismatched_totals_fail_reconciliation():
    balanced = dict.fromkeys(TOTAL_COLUMNS, 0)
    check_totals(Row(**balanced))
    with pytest.raises(
        ReconciliationError, match="^geo_summary_value is 1, expected 0$"
    ):
        check_totals(Row(**{**balanced, "geo_summary_value": 1}))


def test_payment_is_late_only_when_loaded_after_close_day(spark, tmp_path):
    payments = [
        make_payment("o1", "80", loaded=date(2025, 2, 5)),
        make_payment("o1", "20", loaded=date(2025, 2, 6)),
    ]
    lake = write_lake(
        tmp_path, orders=[make_order("o1", "c1")], order_payments=payments
    )
    assert_rows(
        month_close_restatement(spark, lake, close_day=5),
        [("2025-01", 80.0, 1, 20.0, 100.0, 25.0)],
    )


def test_net_revenue_bridge_deducts_duplicates_lost_orders_and_refunds(spark, tmp_path):
    payments = [
        make_payment("o1", "100"),
        make_payment("o1", "100.0"),
        make_payment("o1", "-30", sequential="2"),
        make_payment("o2", "7"),
    ]
    orders = [make_order("o1", "c1"), make_order("o2", "c1", status="CANCELED")]
    lake = write_lake(tmp_path, orders=orders, order_payments=payments)
    assert_rows(
        net_revenue_bridge(spark, lake),
        [("2025-01", 177.0, 100.0, 7.0, 100.0, 30.0, 70.0)],
    )
