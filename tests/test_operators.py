"""Check the relational operators against brute-force reference implementations."""

import math
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, spark_partition_id, when

from tenderlake.marts.payments import build_payment_details
from tenderlake.operators import skew
from tenderlake.operators.components import with_component
from tenderlake.operators.cooccurrence import find_frequent_pairs
from tenderlake.operators.joins import skew_join
from tenderlake.operators.proximity import with_cluster
from tenderlake.operators.quantiles import exact_percentiles, percentile, rank_values
from tenderlake.operators.selection import top_n_per_group
from tenderlake.session import session_options, create_small_df
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import open_lake
from tests.compare import LARGE_DATA_OPTIONS, assert_rows, to_tuples
from tests.metrics import measured


def reference_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.fixture
def skewed_rows(spark):
    """Return a DataFrame where a third of the rows share one hot key and a sixth have a null key."""
    key = when(col("id") % 3 == 0, "hot").when(
        col("id") % 6 != 1, col("id").cast("string")
    )
    return spark.range(0, 30_000, 1, 16).withColumn("key", key)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, skewed_rows, how):
    lookup_df = create_small_df(
        spark, zip(["hot", "hot", "2", "", None], "abcde"), "key string, name string"
    )
    assert_rows(
        skew_join(skewed_rows, lookup_df, "key", how),
        skewed_rows.join(lookup_df, "key", how).toArrow(),
    )


def test_skew_join_spreads_hot_and_null_keys_across_partitions(spark, skewed_rows):
    lookup_df = skewed_rows.groupBy("key").agg(F.min("id").alias("first_id"))
    with session_options(
        spark, {**LARGE_DATA_OPTIONS, "spark.sql.shuffle.partitions": "16"}
    ):
        assert skew.find_hot_keys(skewed_rows, "key").values == {"hot", ""}
        assert not skew.find_hot_keys(skewed_rows, "id").values
        partition_sizes_df = (
            skew_join(skewed_rows, lookup_df, "key")
            .groupBy(spark_partition_id())
            .count()
        )
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 30_000 / 6


def test_combine_by_key_matches_plain_aggregation(skewed_rows):
    def sum_ids(input_df):
        return input_df.groupBy("key", "parity").agg(F.sum("id").alias("id"))

    df = skewed_rows.withColumn("parity", col("id") % 2)
    is_hot = skew.find_hot_keys(df, "key").is_hot("key")
    assert_rows(skew.combine_by_key(df, "key", is_hot, sum_ids), sum_ids(df).toArrow())


def test_finds_hot_key_in_highly_compressible_table(spark):
    key = when(col("id") < 1_000_000, "hot").otherwise(
        floor(col("id") / 5000).cast("string")
    )
    assert skew.find_hot_keys(
        materialize(spark.range(3_000_000).select(key.alias("key"))), "key"
    ).values == {"hot"}


@pytest.mark.parametrize("row_count", [30_000, 45_000])
def test_finds_hot_keys_in_one_scan_when_row_count_is_given(
    spark, skewed_rows, row_count
):
    with measured(spark) as metrics:
        assert skew.find_hot_keys(skewed_rows, "key", row_count).values == {"hot", ""}
    assert metrics["rows"] == 30_000


def test_lake_caches_hot_keys_per_table_and_key(spark, odd_lake):
    raw_lake = open_lake(spark, odd_lake)
    build_payment_details(raw_lake)
    with measured(spark) as metrics:
        build_payment_details(raw_lake)
    assert (
        metrics["jobs"] == 0
        and "o0" in raw_lake.hot_keys("order_payments", "order_id").values
    )


@pytest.mark.parametrize("largest_cents", [50, 10**7, 10**18 - 1])
def test_exact_percentiles_match_nearest_rank_values(spark, largest_cents):
    rng = random.Random(largest_cents)
    uniform_cents = [rng.randint(-largest_cents, largest_cents) for _ in range(300)]
    near_max_cents = [largest_cents - rng.randint(0, 40) for _ in range(300)]
    values = sorted(Decimal(cents) / 100 for cents in uniform_cents + near_max_cents)
    df = create_small_df(
        spark, [(value,) for value in [*values, None]], "value decimal(18,2)"
    )

    percents = [0, 20, 50, 80, 99.5, 100]
    for percent, actual in zip(percents, exact_percentiles(df, "value", percents)):
        expected = values[max(math.ceil(percent * len(values) / 100), 1) - 1]
        assert (actual.value, actual.count) == (expected, len(values))
        assert actual.at_or_above == sum(value >= expected for value in values)


def test_percentile_rejects_unknown_method_and_out_of_range_percent(spark):
    with pytest.raises(ValueError, match="method"):
        percentile(spark.range(3), "id", 80, "fast")
    with pytest.raises(ValueError, match="between 0 and 100"):
        percentile(spark.range(3), "id", 800)


def test_ranks_are_correct_when_group_spans_multiple_partitions(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("aaab"), rng.randint(0, 60), rng.randint(1, 3)) for _ in range(300)
    ]

    def sum_weights(group, low, high):
        return sum(
            weight
            for name, value, weight in rows
            if name == group and low <= value <= high
        )

    expected = {
        (g, v, sum_weights(g, v, v), sum_weights(g, 0, v - 1), sum_weights(g, 0, 60))
        for g, v, _ in rows
    }
    with session_options(spark, LARGE_DATA_OPTIONS):
        df = create_small_df(spark, rows, "name string, value int, weight int")
        assert_rows(rank_values(df, "value", ["name"], weight="weight"), list(expected))


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_n_per_group(spark, limit):
    df = spark.range(3000).withColumn("parity", col("id") % 2)
    top_df = top_n_per_group(df, "parity", [desc("id")], limit, "rank")
    assert_rows(
        top_df, [(i, i % 2, (3001 - i) // 2) for i in range(3000 - 2 * limit, 3000)]
    )


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    rng = random.Random(2)
    nodes = [f"n{i}" for i in range(200)]
    rng.shuffle(nodes)
    edges = list(zip(nodes[:70], nodes[1:71])) + [
        (nodes[80], leaf) for leaf in nodes[80:140]
    ]
    edges += [tuple(rng.choices(nodes[140:], k=2)) for _ in range(35)] * 2
    components_df = with_component(
        create_small_df(spark, [(node,) for node in nodes], "node string"),
        "node",
        create_small_df(spark, edges, "a string, b string"),
        "root",
    )
    assert dict(to_tuples(components_df)) == reference_component_roots(nodes, edges)


def test_clusters_match_connected_components_of_nearby_points(spark):
    rng, max_distance = random.Random(3), 5
    points = list({(rng.randint(-60, 60), rng.randint(-60, 60)) for _ in range(220)})
    edges = [
        (a, b)
        for a, b in combinations(points, 2)
        if max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= max_distance
    ]
    clustered_df = with_cluster(
        materialize(create_small_df(spark, points, "x bigint, y bigint")),
        max_distance,
        "cluster",
    )
    cluster_ids = {(x, y): cluster_id for x, y, cluster_id in to_tuples(clustered_df)}
    actual = {
        point: min(
            other for other in points if cluster_ids[other] == cluster_ids[point]
        )
        for point in points
    }
    assert actual == reference_component_roots(points, edges)


@pytest.mark.parametrize("minimum", [1, 3])
def test_frequent_pairs_count_baskets_of_every_size(spark, minimum):
    rng = random.Random(minimum)
    items = [f"i{i}" for i in range(30)]
    baskets = [
        sorted(rng.sample(items, rng.choice([1, 2, 3, 4, 4, 9]))) for _ in range(45)
    ] + [sorted(items)]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    rows = [
        (str(basket_id), item)
        for basket_id, basket in enumerate(baskets)
        for item in basket
    ]
    pairs_df = find_frequent_pairs(
        materialize(create_small_df(spark, rows, "basket string, item string")),
        minimum,
        tile_size=4,
    )
    assert_rows(
        pairs_df.select("item_a", "item_b", "together", "baskets_a", "baskets_b"),
        [
            (a, b, count, item_counts[a], item_counts[b])
            for (a, b), count in pair_counts.items()
            if count >= minimum
        ],
    )
