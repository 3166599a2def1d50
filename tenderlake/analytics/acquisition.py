"""Seller acquisition funnel and post-deal sales by marketing channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, datediff, isnotnull, lit

from tenderlake.functions.labels import UNKNOWN
from tenderlake.functions.money import cast_decimals_to_double, sum_measures, total
from tenderlake.functions.periods import utc_date
from tenderlake.functions.values import parse_amount, read_time
from tenderlake.marts.cleaning import deduplicate_orders
from tenderlake.operators.joins import skew_join, union_all
from tenderlake.operators.selection import deduplicate_by_key
from tenderlake.plans.ingest import read_delivered_tables
from tenderlake.sources.csv_drops import read_drops
from tenderlake.sources.lake import RawTables
from tenderlake.sources.manifest import MART_INPUT_COLUMNS

FUNNEL_COLUMNS = {
    "mql": ("mql_id", "first_contact_date", "origin"),
    "closed_deals": ("mql_id", "seller_id", "won_date"),
    "orders": MART_INPUT_COLUMNS["orders"],
    "order_items": ("order_id", "seller_id", "price"),
}


def _deduplicate_leads(raw: RawTables) -> DataFrame:
    """Return one row per lead, with its minimum origin and earliest contact time."""
    raw_leads = raw["mql"].filter(isnotnull("mql_id"))
    return raw_leads.groupBy("mql_id").agg(
        coalesce(F.min("origin"), lit(UNKNOWN)).alias("origin"),
        F.min(read_time("first_contact_date")).alias("contacted_at"),
    )


def _get_post_deal_sales(raw: RawTables, sellers: DataFrame) -> DataFrame:
    """Sum ``price`` per acquired seller and order, for orders purchased at or after the time the deal was won."""
    items = (
        raw["order_items"]
        .dropna(subset=["order_id", "seller_id"])
        .select("order_id", "seller_id", parse_amount("price"))
    )
    sales = items.groupBy("order_id", "seller_id").agg(*sum_measures("price"))
    seller_sales = skew_join(
        sales,
        sellers,
        "seller_id",
        "inner",
        hot=raw.hot_keys("order_items", "seller_id"),
    )
    dated_sales = skew_join(
        seller_sales,
        deduplicate_orders(raw["orders"]),
        "order_id",
        "inner",
        hot=raw.hot_keys("order_items", "order_id"),
    )
    return dated_sales.filter("order_purchase_timestamp >= won_at")


def acquisition_funnel(raw: RawTables) -> DataFrame:
    """Compute funnel metrics per lead origin from raw tables containing :data:`FUNNEL_COLUMNS`."""
    leads = _deduplicate_leads(raw)
    deals = raw["closed_deals"].select(
        "mql_id", "seller_id", read_time("won_date").alias("won_at")
    )
    won_leads = deals.groupBy("mql_id").agg(
        lit(True).alias("is_won"), F.min("won_at").alias("won_at")
    )
    days_to_win = datediff(utc_date("won_at"), utc_date("contacted_at")).alias(
        "days_to_win"
    )
    attributed_deals = skew_join(
        deals.dropna(),
        leads,
        "mql_id",
        "inner",
        hot=raw.hot_keys("closed_deals", "mql_id"),
    )
    sellers = deduplicate_by_key(
        attributed_deals.select("seller_id", "won_at", "mql_id", "origin"), "seller_id"
    )
    stages = [
        leads.join(won_leads, "mql_id", "left").select(
            "origin", "mql_id", "is_won", days_to_win
        ),
        sellers.select("origin", "seller_id"),
        _get_post_deal_sales(raw, sellers).select("origin", "price"),
    ]
    return (
        union_all(stages)
        .groupBy("origin")
        .agg(
            count("mql_id").alias("leads"),
            count("is_won").alias("won_leads"),
            avg("days_to_win").alias("avg_days_to_win"),
            count("seller_id").alias("won_sellers"),
            total("price").alias("total_item_value"),
        )
    )


def seller_acquisition_funnel(spark: SparkSession, drops_dir: str) -> DataFrame:
    """Return leads, won leads, average days to win, acquired sellers and post-deal sales per lead origin.

    All complete drops are combined. A missing origin defaults to ``unknown``. A seller with multiple deals is
    attributed to the earliest one with a known lead and a valid timestamp, with ties broken by the smallest lead id.
    Duplicate leads and deals do not affect the result, but duplicate items are all counted.
    """
    return cast_decimals_to_double(
        acquisition_funnel(
            read_delivered_tables(read_drops(spark, drops_dir), FUNNEL_COLUMNS)
        )
    )
