"""Market basket analysis and seller scorecards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from tenderlake.functions.money import cast_decimals_to_double, sum_measures, total
from tenderlake.functions.values import parse_amount, non_empty, read_int, text
from tenderlake.marts.cleaning import (
    get_order_accounts,
    min_name_per_key,
    deduplicate_customers,
)
from tenderlake.marts.customers import get_high_value_persons, build_segmented_addresses
from tenderlake.marts.rollup import PERSON_KEY
from tenderlake.operators.cooccurrence import find_frequent_pairs
from tenderlake.operators.joins import skew_join
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import RawTables, open_lake


def products_bought_together(
    spark: SparkSession, lake_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders. Lift > 1 means more often than chance."""
    items = open_lake(spark, lake_dir)["order_items"].filter(
        non_empty("order_id") & non_empty("product_id")
    )
    basket_items = materialize(
        items.select(text("order_id"), text("product_id"))
        .distinct()
        .toDF("basket", "item")
    )
    return find_frequent_pairs(basket_items, min_orders).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        col("together").alias("orders_together"),
        col("baskets_a").alias("orders_a"),
        col("baskets_b").alias("orders_b"),
        "lift",
    )


def _flag_high_value_orders(raw: RawTables) -> DataFrame:
    persons = get_high_value_persons(build_segmented_addresses(raw))
    customers = raw["customers"]
    orders = raw["orders"]
    accounts = skew_join(
        deduplicate_customers(customers),
        persons,
        PERSON_KEY,
        "inner",
        hot=raw.hot_keys("customers", PERSON_KEY),
    )
    flagged_orders = skew_join(
        get_order_accounts(orders),
        accounts,
        "customer_id",
        "inner",
        hot=raw.hot_keys("orders", "customer_id"),
    )
    return flagged_orders.select("order_id", "is_high_value")


def _average_order_ratings(reviews: DataFrame) -> DataFrame:
    scores = reviews.select(text("order_id"), read_int("review_score").alias("score"))
    return (
        scores.filter(col("score").between(1, 5))
        .groupBy("order_id")
        .agg(avg("score").alias("rating"))
    )


def seller_scorecard(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Return each seller's order count, total sales, sales to high-value customers and average order rating."""
    raw = open_lake(spark, lake_dir)
    items = raw["order_items"].filter(non_empty("seller_id") & non_empty("order_id"))
    sales = items.select(
        text("seller_id"), text("order_id"), parse_amount("price")
    ).groupBy("seller_id", "order_id")
    order_lookups = [
        _flag_high_value_orders(raw),
        _average_order_ratings(raw["order_reviews"]),
    ]
    scorecards = (
        skew_join(
            sales.agg(*sum_measures("price")),
            order_lookups,
            "order_id",
            hot=raw.hot_keys("order_items", "order_id"),
        )
        .groupBy("seller_id")
        .agg(
            count("*").alias("total_orders"),
            total("price").alias("total_item_value"),
            total("price", where=col("is_high_value")).alias("high_value_item_value"),
            count("rating").alias("rated_orders"),
            avg("rating").alias("avg_rating"),
        )
    )
    states = min_name_per_key(raw["sellers"], "seller_id", "seller_state")
    return cast_decimals_to_double(states.join(scorecards, "seller_id", "right"))
