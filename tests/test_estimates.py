"""Tests that approximate queries stay within their documented error bounds."""

import math

import pyarrow.compute as pc
import pytest

from tenderlake.marts.customers import customer_value_mart_approx
from tenderlake.marts.payments import order_payments_mart_approx
from tenderlake.marts.thresholds import high_value_thresholds_approx
from tenderlake.reports.estimates import (
    distinct_customers_approx,
    payment_quantiles_approx,
)
from tests.compare import assert_rows, run_sql_definition, to_tuples


def assert_near_80th_percentile(threshold, values):
    sorted_values = sorted(map(float, values))
    rank = math.ceil(len(sorted_values) * 4 / 5)
    tolerance = 1 + len(sorted_values) // 5000
    assert threshold in sorted_values[max(rank - tolerance, 1) - 1 : rank + tolerance]


def test_approx_thresholds_are_values_near_80th_percentile(spark, data_dir):
    lake_dir = str(data_dir / "sf0.1")
    values_by_measure = (
        run_sql_definition("measured_values", lake_dir)
        .to_pandas()
        .groupby("measure")["value"]
    )
    estimates = to_tuples(high_value_thresholds_approx(spark, lake_dir))
    assert [measure for measure, _, _ in estimates] == ["payment", "customer"]
    for measure, count, threshold in estimates:
        assert count == len(values_by_measure.get_group(measure))
        assert_near_80th_percentile(threshold, values_by_measure.get_group(measure))


@pytest.mark.parametrize(
    ("query", "value", "label", "high"),
    [
        (order_payments_mart_approx, "payment_value", "high_value_order_flag", 1),
        (
            customer_value_mart_approx,
            "total_payment_value",
            "customer_value_segment",
            "High Value",
        ),
    ],
)
def test_approx_mart_differs_only_in_high_value_threshold(
    spark, odd_lake, query, value, label, high
):
    approx = query(spark, odd_lake).toArrow()
    exact = run_sql_definition(query.__name__.removesuffix("_approx"), odd_lake)
    assert_rows(approx.drop_columns(label), exact.drop_columns(label))

    threshold = pc.min(approx.filter(pc.field(label) == high)[value]).as_py()
    assert pc.max(approx.filter(pc.field(label) != high)[value]).as_py() < threshold
    assert_near_80th_percentile(threshold, approx[value].to_pylist())


def test_distinct_counts_roll_up_from_stored_sketches(spark, data_dir, tmp_path):
    lake_dir = str(data_dir / "sf0.1")
    approx = {
        row[:4]: row[4:]
        for row in to_tuples(distinct_customers_approx(spark, lake_dir, str(tmp_path)))
    }
    exact = {
        row[:4]: row[4:]
        for row in to_tuples(run_sql_definition("exact_distinct_customers", lake_dir))
    }
    assert approx.keys() == exact.keys()
    for group_key, counts in exact.items():
        assert approx[group_key] == pytest.approx(counts, rel=0.05, abs=2)
    sketches_df = spark.read.parquet(str(tmp_path / "state_month_sketches"))
    assert sketches_df.count() == sum(grain == "state_month" for grain, *_ in exact)


def test_quantiles_are_within_half_a_percentile(spark, data_dir):
    lake_dir = str(data_dir / "sf0.1")
    payments = (
        run_sql_definition("payment_base", lake_dir)
        .filter(pc.field("customer_state") != "")
        .to_pandas()
    )
    groups = payments.groupby(["customer_state", "payment_type"])["payment_value"]
    rows = to_tuples(payment_quantiles_approx(spark, lake_dir))
    assert len(rows) == len(groups)
    for state, payment_type, count, *estimates in rows:
        values = sorted(groups.get_group((state, payment_type)))
        assert count == len(values)
        for percentile, estimate in zip((50, 80, 95, 99), estimates, strict=True):
            lower, upper = (
                values[math.ceil((percentile + offset) * count / 100) - 1]
                for offset in (-0.5, 0.5)
            )
            assert lower <= estimate <= upper


def test_approx_queries_handle_empty_input(spark, empty_lake):
    assert_rows(
        high_value_thresholds_approx(spark, empty_lake),
        [("payment", 0, 0.0), ("customer", 0, 0.0)],
    )
    assert order_payments_mart_approx(spark, empty_lake).isEmpty()
    assert customer_value_mart_approx(spark, empty_lake).isEmpty()
    assert distinct_customers_approx(spark, empty_lake).isEmpty()
    assert payment_quantiles_approx(spark, empty_lake).isEmpty()
