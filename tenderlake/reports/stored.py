"""Dashboard reports built from the stored marts, with no cleaning or raw table reads between refreshes."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tenderlake.functions.money import to_decimal_amount
from tenderlake.marts.rollup import aggregate_order_spend
from tenderlake.marts.schemas import (
    CUSTOMER_VALUE,
    GEO_PAYMENTS,
    ORDER_PAYMENTS,
    PAYMENT_METHODS,
    Mart,
)
from tenderlake.reports import methods, overview, regions, segments


def get_available_reports(
    marts: Mapping[Mart, DataFrame],
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each report these marts support. Each yields the same rows as the query of that name."""

    def with_decimal_value(mart: Mart) -> DataFrame:
        return marts[mart].withColumn(
            mart.value_column, to_decimal_amount(mart.value_column)
        )

    payments = with_decimal_value(ORDER_PAYMENTS)
    customers = with_decimal_value(CUSTOMER_VALUE)
    payment_methods = with_decimal_value(PAYMENT_METHODS)
    geo_payments = with_decimal_value(GEO_PAYMENTS)
    orders = aggregate_order_spend(payments, ["order_purchase_month"])
    spend = payments.withColumns(
        {"payments": lit(1), "total_payment_value": col("payment_value")}
    )
    return {
        "executive_kpis": partial(overview.kpi_figures, payments, customers),
        "monthly_payment_trend": partial(overview.trend_chart, orders),
        "monthly_growth_drivers": partial(overview.growth_chart, orders),
        "revenue_by_payment_type": partial(methods.revenue_chart, payment_methods),
        "avg_value_by_payment_type": partial(methods.average_chart, payments),
        "avg_value_by_installment_group": partial(
            methods.installment_chart, payment_methods
        ),
        "credit_card_installment_impact": partial(methods.card_chart, payments),
        "segment_contribution": partial(segments.segment_chart, customers),
        "high_value_preferred_payment": partial(
            segments.preferred_type_chart, customers
        ),
        "segment_payment_behaviour": partial(
            segments.behaviour_chart, spend, customers
        ),
        "top_spending_customers": partial(segments.top_customers_table, customers),
        "top_states_by_value": partial(regions.states_chart, geo_payments),
        "top_cities_by_high_value_customers": partial(
            regions.cities_chart, geo_payments
        ),
        "regional_opportunity": partial(regions.opportunity_table, geo_payments),
        "under_optimised_regions": partial(
            regions.under_optimised_table, geo_payments, payments
        ),
        "payment_preference_by_state": partial(regions.state_preference_chart, spend),
    }
