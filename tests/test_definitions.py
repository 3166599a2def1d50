"""Tests that each query with a SQL definition returns the same rows as that definition."""

import pytest
from pyspark.sql import DataFrameWriter

from tenderlake.catalog import QUERIES
from tenderlake.definitions import list_relations
from tenderlake.session import session_options
from tenderlake.sinks.scratch import materialize
from tests.compare import LARGE_DATA_OPTIONS, assert_rows, run_sql_definition

QUERIES_WITH_SQL = [name for name in QUERIES if name in list_relations()]

# Sort order guaranteed by each report. A leading minus sign means descending.
SORT_KEYS = {
    "avg_value_by_installment_group": "-avg_payment_value installment_group",
    "avg_value_by_payment_type": "-avg_payment_value payment_type",
    "credit_card_installment_impact": "installment_group",
    "high_value_preferred_payment": "-total_customers preferred_payment_type",
    "installment_uptake_by_basket": "basket_decile",
    "monthly_growth_drivers": "order_purchase_month",
    "monthly_payment_trend": "order_purchase_month",
    "net_revenue_bridge": "order_purchase_month",
    "payment_mix_shift": "order_purchase_month payment_type",
    "payment_preference_by_state": "customer_state preference_rank",
    "premium_regions": "-premium_score customer_state customer_city",
    "regional_opportunity": "-total_payment_value customer_state customer_city",
    "revenue_by_payment_type": "-total_payment_value payment_type",
    "segment_contribution": "-total_payment_value customer_value_segment",
    "segment_payment_behaviour": "customer_value_segment payment_type",
    "top_cities_by_high_value_customers": "-high_value_customer_count customer_state customer_city",
    "top_spending_customers": "-total_payment_value customer_unique_id customer_city customer_state",
    "top_states_by_value": "-total_payment_value customer_state",
    "under_optimised_regions": "-total_customers customer_state customer_city",
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.fixture
def explained_writes(monkeypatch):
    """Print the physical plan of every DataFrame written, since materializing a result truncates its lineage."""
    original_init = DataFrameWriter.__init__

    def explain_and_init(writer, df):
        df.explain()
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", explain_and_init)


def test_detects_cross_join_upstream_of_materialization(
    spark, capsys, explained_writes
):
    materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
    assert "BroadcastNestedLoopJoin" in capsys.readouterr().out


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, odd_lake, name, capsys, explained_writes):
    with session_options(spark, LARGE_DATA_OPTIONS):
        result_df = QUERIES[name](spark, odd_lake)
        result_df.explain()
        plan = capsys.readouterr().out
        actual = result_df.toArrow()

    assert actual.num_rows > 0
    assert_rows(actual, run_sql_definition(name, odd_lake))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
    if name in SORT_KEYS:
        keys = [
            (key.lstrip("-"), "descending" if key[0] == "-" else "ascending")
            for key in SORT_KEYS[name].split()
        ]
        assert_rows(actual, actual.sort_by(keys), ordered=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition_on_empty_input(spark, empty_lake, name):
    assert_rows(QUERIES[name](spark, empty_lake), run_sql_definition(name, empty_lake))
