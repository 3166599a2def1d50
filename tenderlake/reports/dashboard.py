"""Precomputed tables that serve the dashboard without rescanning the payments."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    row_number,
)

from tenderlake.functions.labels import UNKNOWN
from tenderlake.functions.money import cast_decimals_to_double, sum_measures
from tenderlake.functions.values import non_empty
from tenderlake.marts.cleaning import get_booked_payments, get_orders_with_dates
from tenderlake.marts.customers import build_customer_rows, segmented_profiles
from tenderlake.marts.payments import build_payment_method_rows, payment_threshold
from tenderlake.marts.places import (
    LOCATION_KEYS,
    aggregate_by_location,
    apply_address_weights,
)
from tenderlake.marts.rollup import (
    PERSON_KEY,
    aggregate_account_spend,
    aggregate_order_spend,
)
from tenderlake.marts.schemas import CUSTOMER_VALUE, GEO_PAYMENTS, PAYMENT_METHODS, Mart
from tenderlake.operators.joins import union_all
from tenderlake.reports.methods import installment_chart, revenue_chart
from tenderlake.reports.regions import cities_chart, states_chart
from tenderlake.reports.segments import segment_chart
from tenderlake.session import run_concurrently
from tenderlake.settings import Settings, resolve_settings
from tenderlake.sinks.database import Database
from tenderlake.sources.lake import open_lake

ALL = "all"


@dataclass(frozen=True)
class Chart:
    """A chart definition: its source mart, transformation, and the label and measure columns to plot."""

    name: str
    mart: Mart
    compute: Callable[[DataFrame], DataFrame]
    labels: tuple[str, ...]
    measure: str


CHARTS = (
    Chart(
        "revenue_by_payment_type",
        PAYMENT_METHODS,
        revenue_chart,
        ("payment_type",),
        "total_payment_value",
    ),
    Chart(
        "avg_value_by_installment_group",
        PAYMENT_METHODS,
        installment_chart,
        ("installment_group",),
        "avg_payment_value",
    ),
    Chart(
        "top_states_by_value",
        GEO_PAYMENTS,
        states_chart,
        ("customer_state",),
        "total_payment_value",
    ),
    Chart(
        "top_cities_by_high_value_customers",
        GEO_PAYMENTS,
        cities_chart,
        LOCATION_KEYS,
        "high_value_customer_count",
    ),
    Chart(
        "segment_contribution",
        CUSTOMER_VALUE,
        segment_chart,
        ("customer_value_segment",),
        "total_payment_value",
    ),
)


def open_dashboard_database(spark: SparkSession, settings: Settings) -> Database:
    """Open the ``<database>_dashboard`` catalog database.

    It is separate from the warehouse because charts cover every mart row, including those the warehouse quarantines.
    """
    return Database(spark, f"{settings.database}_dashboard", settings.warehouse_dir)


def build_chart_points(read_mart: Callable[[str], DataFrame]) -> DataFrame:
    """Build each chart's data points, ranked by descending value. ``read_mart`` loads a mart by name."""
    points = union_all(
        chart.compute(read_mart(chart.mart.name)).select(
            lit(chart.name).alias("chart"),
            array(*chart.labels).alias("labels"),
            col(chart.measure).cast("double").alias("value"),
        )
        for chart in CHARTS
    )
    position = row_number().over(
        Window.partitionBy("chart").orderBy(desc("value"), "labels")
    )
    return points.select(
        "chart",
        position.alias("position"),
        array_join("labels", "/").alias("label"),
        "value",
    )


def dashboard_refresh(
    spark: SparkSession, lake_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Write the three summary marts, then the five charts derived from them, so all charts use the same snapshot."""
    settings = resolve_settings(spark, settings)
    raw = open_lake(spark, lake_dir)
    database = open_dashboard_database(spark, settings)
    method = settings.threshold_method
    threshold, addresses = run_concurrently(
        spark,
        [
            partial(payment_threshold, raw, method),
            partial(segmented_profiles, raw, method),
        ],
    )
    marts = {
        PAYMENT_METHODS: build_payment_method_rows(
            get_booked_payments(raw["order_payments"]), threshold.value
        ),
        CUSTOMER_VALUE: build_customer_rows(addresses),
        GEO_PAYMENTS: aggregate_by_location(apply_address_weights(addresses)),
    }
    run_concurrently(
        spark,
        [
            partial(database.replace, mart.name, mart.conform(df))
            for mart, df in marts.items()
        ],
    )
    return database.replace("charts", build_chart_points(database.read))


def payment_cube(
    spark: SparkSession, lake_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Write a cube of totals and exact distinct counts by month, state and payment type.

    A rolled-up dimension shows ``all`` and adds 4 (month), 2 (state) or 1 (type) to ``rollup_level``. An order has
    one month and one state, so only payment type needs its own rollup level before payments are summed per order.
    """
    raw = open_lake(spark, lake_dir)
    month_col = "order_purchase_month"
    state_col = "customer_state"
    measures = ("payments", "total_payment_value", "total_orders")
    type_with_rollup = explode(array("payment_type", lit(None)))
    payments = get_booked_payments(raw["order_payments"]).withColumn(
        "payment_type", type_with_rollup
    )
    accounts = aggregate_account_spend(
        raw,
        [month_col, "payment_type"],
        orders=get_orders_with_dates(raw["orders"]),
        per_order=aggregate_order_spend(payments, ["payment_type"]),
    ).fillna({month_col: UNKNOWN, state_col: ""})

    grouping_sets = [
        [PERSON_KEY, "payment_type", *columns]
        for columns in ([month_col, state_col], [month_col], [state_col], [])
    ]
    customer_totals = accounts.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *sum_measures(*measures)
    )
    dimension_bits = {month_col: 4, state_col: 2, "payment_type": 1}
    cells = customer_totals.groupBy(*dimension_bits).agg(
        *sum_measures(*measures),
        count_if(non_empty(PERSON_KEY)).alias("total_customers"),
    )
    rollup_level = sum(
        isnull(dimension).cast("int") * bit for dimension, bit in dimension_bits.items()
    )
    cube = cells.select(rollup_level.alias("rollup_level"), "*").fillna(ALL)
    return open_dashboard_database(spark, resolve_settings(spark, settings)).replace(
        "payment_cube", cast_decimals_to_double(cube)
    )
