"""Exact item co-occurrence counts that scale to very large baskets.

A small basket yields a bounded number of pairs, which are counted directly. For large baskets, a pair that shares
n baskets must share one outside the n - 1 largest of either item (the prefix filter of Chaudhuri et al., ICDE 2006).
Those largest baskets are therefore deferred: they generate no pairs and are only probed for candidates found elsewhere.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from tenderlake.functions.money import safe_divide
from tenderlake.operators.joins import skew_join
from tenderlake.operators.selection import top_n_per_group
from tenderlake.operators.skew import HotKeys, find_hot_keys
from tenderlake.session import run_concurrently
from tenderlake.sinks.scratch import materialize

TILE_SIZE = 64


def _build_small_basket_tiles(memberships: DataFrame) -> DataFrame:
    """Represent each small basket as a single tile paired with itself."""
    baskets = memberships.groupBy("basket").agg(collect_list("item").alias("items"))
    return baskets.selectExpr("items", "items AS others", "false AS apart")


def _build_tile_pairs(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Split large baskets into tile pairs, so that no row holds a whole basket and no task generates all its pairs."""
    num_tiles = ceil(col("size") / tile_size)
    tiles = memberships.groupBy(
        "basket",
        num_tiles.alias("tiles"),
        pmod(xxhash64("item"), num_tiles).alias("tile"),
    ).agg(collect_list("item").alias("items"))
    left_tiles = tiles.withColumn(
        "partner", explode(sequence("tile", col("tiles") - 1))
    )
    right_tiles = tiles.select(
        "basket", col("tile").alias("partner"), col("items").alias("others")
    )
    return left_tiles.join(right_tiles, ["basket", "partner"]).selectExpr(
        "items", "others", "tile < partner AS apart"
    )


def _count_pairs(tile_pairs: DataFrame) -> DataFrame:
    """Count unordered pairs between ``items`` and ``others``, which are the same tile unless ``apart`` is true."""
    pairs = (
        tile_pairs.select("apart", "others", explode("items").alias("item"))
        .select("apart", "item", explode("others").alias("other"))
        .filter("apart OR item < other")
    )
    grouped = pairs.groupBy(
        least("item", "other").alias("item_a"),
        greatest("item", "other").alias("item_b"),
    )
    return grouped.agg(count("*").alias("together"))


def _join_item_stats(
    pairs: DataFrame, item_stats: DataFrame, hot_items: HotKeys
) -> DataFrame:
    """Join ``item_stats``, keyed by ``item``, to both items of each pair, with column suffixes ``_a`` and ``_b``."""
    for suffix in "ab":
        renamed = item_stats.toDF(
            *(f"{column}_{suffix}" for column in item_stats.columns)
        )
        pairs = skew_join(pairs, renamed, f"item_{suffix}", hot=hot_items)
    return pairs


def _find_candidate_pairs(
    pair_counts: DataFrame, deferred: DataFrame, hot_items: HotKeys, min_support: int
) -> DataFrame:
    """Return the pairs that can still reach ``min_support``, along with each item's deferred baskets."""
    # Each item has fewer than `min_support` deferred baskets, which bounds the size of these lists.
    deferred_by_item = deferred.groupBy("item").agg(
        collect_list("basket").alias("held")
    )
    both_have_deferred = isnotnull("held_a") & isnotnull("held_b")
    upper_bound = col("together") + when(
        both_have_deferred, least(size("held_a"), size("held_b"))
    ).otherwise(0)
    return _join_item_stats(pair_counts, deferred_by_item, hot_items).filter(
        upper_bound >= min_support
    )


def _count_candidate_pairs(
    candidates: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Complete each candidate pair's count by probing either item's deferred baskets for the other item."""
    probe_item = when(array_contains("held_a", col("basket")), col("item_b")).otherwise(
        col("item_a")
    )
    probes = candidates.withColumn(
        "basket", explode(array_union("held_a", "held_b"))
    ).withColumn("item", probe_item)
    matches = probes.join(large_basket_items, ["basket", "item"], "left_semi").select(
        "item_a", "item_b", lit(1)
    )
    partial_counts = candidates.select("item_a", "item_b", "together").union(matches)
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("together").alias("together")
    )


def find_frequent_pairs(
    memberships: DataFrame, min_support: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that occur ``together`` in at least ``min_support`` baskets, with their ``lift``.

    ``memberships`` must hold distinct ``(basket, item)`` string rows and is read more than once. ``baskets_a`` and
    ``baskets_b`` are the basket counts of the individual items.
    """
    basket_stats = memberships.groupBy("basket").agg(count("*").alias("size"))
    item_stats = (
        memberships.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )
    jobs = [partial(materialize, df) for df in (basket_stats, item_stats)]
    basket_sizes, frequent_items = run_concurrently(memberships.sparkSession, jobs)

    large_baskets = materialize(basket_sizes.filter(col("size") > tile_size))
    hot_items = find_hot_keys(memberships, "item")
    hot_baskets = find_hot_keys(memberships, "basket")
    large_basket_items = skew_join(
        memberships, large_baskets, "basket", "inner", hot=hot_baskets
    )
    large_basket_items = materialize(
        skew_join(
            large_basket_items, frequent_items, "item", "left_semi", hot=hot_items
        )
    )
    deferred = materialize(
        top_n_per_group(
            large_basket_items,
            "item",
            [desc("size"), "basket"],
            min_support - 1,
            "rank",
        )
    )

    small_basket_items = skew_join(
        memberships, large_baskets, "basket", "left_anti", hot=hot_baskets
    )
    non_deferred = large_basket_items.join(deferred, ["basket", "item"], "left_anti")
    pair_counts = _count_pairs(
        _build_small_basket_tiles(small_basket_items).union(
            _build_tile_pairs(non_deferred, tile_size)
        )
    )
    pairs = _count_candidate_pairs(
        materialize(
            _find_candidate_pairs(pair_counts, deferred, hot_items, min_support)
        ),
        large_basket_items,
    )

    lift = safe_divide("together", "baskets_a") * safe_divide(
        basket_sizes.agg(count("*")).scalar(), "baskets_b"
    )
    return _join_item_stats(
        pairs.filter(col("together") >= min_support), frequent_items, hot_items
    ).withColumn("lift", lift)
