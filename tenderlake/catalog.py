"""Registry of built-in queries by name. Each takes a session and a directory of tables and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tenderlake.analytics import (
    acquisition,
    approvals,
    assortment,
    geography,
    identities,
    installments,
    lifecycle,
    monitoring,
)
from tenderlake.marts import (
    address_history,
    cleaning,
    customers,
    payments,
    places,
    thresholds,
)
from tenderlake.models import (
    clusters,
    forecast,
    future_value,
    least_squares,
    offers,
    propensity,
    recommendations,
    tiers,
)
from tenderlake.plans import (
    customer_updates,
    ingest,
    latest_orders,
    payment_updates,
    recovery,
    refresh,
)
from tenderlake.quality import audits, city_names, deliveries, reconciliation
from tenderlake.reports import (
    dashboard,
    estimates,
    methods,
    overview,
    regions,
    segments,
)
from tenderlake.streaming import (
    alerts,
    arrivals,
    hourly_orders,
    payment_matching,
    totals,
)

Query = Callable[..., DataFrame]

TOPICS: dict[str, tuple[Query, ...]] = {
    "Pipeline": (
        refresh.finance_full_refresh,
        ingest.ingest_csv_drops,
        ingest.csv_review_records,
        refresh.build_finance_marts,
        refresh.warehouse_full_reload,
        refresh.validate_warehouse_tables,
        recovery.refresh_restart_after_stop,
        latest_orders.orders_latest_upsert,
        payment_updates.order_mart_incremental_refresh,
        customer_updates.customer_mart_incremental_merge,
    ),
    "Marts": (
        cleaning.clean_customers,
        cleaning.clean_orders,
        cleaning.clean_payments,
        cleaning.order_item_totals,
        payments.payment_base,
        payments.order_payments_mart,
        payments.order_payments_mart_approx,
        payments.payment_method_summary,
        customers.preferred_payment,
        customers.customer_value_mart,
        customers.customer_value_mart_approx,
        address_history.customer_address_history,
        places.geo_payment_summary,
        places.geo_payment_summary_corrected,
        thresholds.high_value_thresholds,
        thresholds.high_value_thresholds_approx,
    ),
    "Reports": (
        overview.executive_kpis,
        overview.monthly_payment_trend,
        overview.monthly_growth_drivers,
        overview.payment_mix_shift,
        methods.revenue_by_payment_type,
        methods.avg_value_by_payment_type,
        methods.avg_value_by_installment_group,
        methods.credit_card_installment_impact,
        methods.split_payment_combinations,
        segments.segment_contribution,
        segments.high_value_preferred_payment,
        segments.segment_payment_behaviour,
        segments.top_spending_customers,
        regions.top_states_by_value,
        regions.top_cities_by_high_value_customers,
        regions.regional_opportunity,
        regions.under_optimised_regions,
        regions.premium_regions,
        regions.payment_preference_by_state,
        regions.lost_revenue_by_state,
        dashboard.dashboard_refresh,
        dashboard.payment_cube,
        estimates.distinct_customers_approx,
        estimates.payment_quantiles_approx,
    ),
    "Quality": (
        deliveries.check_required_files,
        deliveries.csv_header_drift,
        audits.raw_value_audit,
        audits.raw_key_audit,
        city_names.city_name_resolution,
        reconciliation.order_payment_reconciliation,
        reconciliation.mart_totals_reconciliation,
        reconciliation.month_close_restatement,
        reconciliation.net_revenue_bridge,
    ),
    "Analytics": (
        installments.installment_uplift_by_state,
        installments.installment_uptake_by_basket,
        installments.installment_receivables_schedule,
        installments.category_installment_mix,
        approvals.payment_approval_delay,
        monitoring.daily_revenue_monitor,
        monitoring.segment_migration_monthly,
        lifecycle.cohort_retention,
        lifecycle.customer_rfm_scores,
        lifecycle.revenue_concentration,
        lifecycle.retention_targets_per_state,
        identities.customer_identity_groups,
        geography.zip_revenue_map,
        geography.high_value_campaign_zones,
        assortment.products_bought_together,
        assortment.seller_scorecard,
        acquisition.seller_acquisition_funnel,
    ),
    "Streams": (
        arrivals.stream_ingest_csv_drops,
        totals.stream_payment_method_totals,
        totals.stream_daily_state_revenue,
        totals.stream_customer_value,
        hourly_orders.stream_hourly_orders,
        alerts.stream_high_value_alerts,
        alerts.stream_unmatched_payments,
        payment_matching.stream_payment_matching,
    ),
    "Models": (
        tiers.customer_value_tiers,
        clusters.customer_behaviour_clusters,
        least_squares.installment_effect_regression,
        forecast.state_revenue_forecast,
        forecast.state_forecast_backtest,
        future_value.customer_future_value,
        propensity.high_value_propensity,
        propensity.installment_propensity,
        recommendations.product_recommendations,
        offers.payment_option_revenue_uplift,
        offers.personalised_payment_offers,
    ),
}

QUERIES: dict[str, Query] = {
    query.__name__: query for topic in TOPICS.values() for query in topic
}
