"""Product recommendations based on clusters of co-purchased products.

Label propagation over all purchases assigns products to groups. The model weights each group by its share of a person's
purchase history, and each product by its share of all purchases in that group. The product ranking within a group is
therefore the same for every person, so the exact top N can be found without scoring every product.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tenderlake.functions.money import safe_divide
from tenderlake.functions.values import non_empty, text
from tenderlake.marts.cleaning import has_purchase_time, get_order_details
from tenderlake.marts.customers import get_high_value_persons, build_segmented_addresses
from tenderlake.marts.rollup import PERSON_KEY
from tenderlake.models.features import TRAINING_CUTOFF
from tenderlake.operators.joins import skew_join, combine_single_rows, union_all
from tenderlake.operators.quantiles import rank_values
from tenderlake.operators.selection import top_n_per_group
from tenderlake.operators.skew import combine_by_key, find_hot_keys
from tenderlake.session import get_partition_count, run_concurrently
from tenderlake.sinks.folders import replace_folder
from tenderlake.sinks.scratch import (
    DENSE_CODEC,
    make_alternating_materializer,
    materialize,
    materialize_bucketed,
    new_run_folder,
)
from tenderlake.sources.lake import RawTables, open_lake

log = logging.getLogger(__name__)

# Label propagation iterations. Each updates only a fraction of the products, so that labels do not oscillate.
_NUM_ITERATIONS = 5
_UPDATE_FRACTION = 0.6
# Pseudo-count that smooths each person's preferences towards the global purchase distribution.
PRIOR_PURCHASES = 4
# Scale the bucket count with table size so that each task can sort its bucket in memory.
_ROWS_PER_BUCKET = 1_000_000
_UNRANKED = 1 << 62


def _bucket_count(spark: SparkSession, row_count: int) -> int:
    return max(get_partition_count(spark), row_count // _ROWS_PER_BUCKET)


def first_purchases(raw: RawTables) -> DataFrame:
    """Return the first purchase date for each identified person and product, bucketed by person."""

    def aggregate_first_purchase(df: DataFrame) -> DataFrame:
        return df.groupBy(PERSON_KEY, "product_id").agg(
            F.min("bought_on").alias("bought_on")
        )

    orders = get_order_details(raw, PERSON_KEY).filter(
        has_purchase_time() & non_empty(PERSON_KEY)
    )
    valid_items = raw["order_items"].filter(
        non_empty("order_id") & non_empty("product_id")
    )
    items = valid_items.select(text("order_id"), text("product_id"))
    hot_keys = {
        "order_id": find_hot_keys(items, "order_id"),
        "customer_id": raw.hot_keys("orders", "customer_id"),
        PERSON_KEY: raw.hot_keys("customers", PERSON_KEY),
    }
    joined = skew_join(items, orders, "order_id", "inner", hot=hot_keys["order_id"])
    purchases = joined.withColumnRenamed("order_purchase_date", "bought_on")
    # Unlike a chain of ORs, this is not split and pushed below the joins, so hot and other rows share their shuffles.
    is_hot = greatest(*(keys.is_hot(key) for key, keys in hot_keys.items()))
    num_buckets = _bucket_count(items.sparkSession, raw["order_items"].count())
    first_purchases = combine_by_key(
        purchases, PERSON_KEY, is_hot, aggregate_first_purchase, num_buckets
    )
    return materialize_bucketed(
        first_purchases, PERSON_KEY, buckets=num_buckets, codec=DENSE_CODEC
    )


def _deterministic_uniform(seed: int, *keys: str) -> Column:
    """Return a hash-based uniform value in [0, 1) that is reproducible across runs."""
    return pmod(xxhash64(lit(seed), *keys), lit(1 << 20)) / (1 << 20)


def _compute_group_votes(
    regular_df: DataFrame, hot_df: DataFrame, iteration: int, group_share: Column
) -> DataFrame:
    """Return each buyer's vote for a preferred group, for the products being updated in this iteration.

    ``regular_df`` is partitioned by person. ``hot_df`` holds the purchases of a few hot persons and is not repartitioned.
    """
    affinity = (
        col("count")
        - col("owned") * group_share
        + _deterministic_uniform(iteration, PERSON_KEY, "group_id") / 5
    )
    preference = struct(affinity.alias("liking"), "group", "volume", "count")
    # A product must not vote for itself, so pick two favourites per person, one from each random half of their groups.
    in_first_half = _deterministic_uniform(iteration, "group_id", PERSON_KEY) < 0.5
    best_per_half = {
        "one": F.max(when(in_first_half, preference)),
        "other": F.max(when(~in_first_half, preference)),
    }

    with_counts = regular_df.withColumn(
        "count", count("*").over(Window.partitionBy("person", "group"))
    )
    hot_favourites = (
        hot_df.groupBy("person", PERSON_KEY, "owned", "group", "group_id", "volume")
        .count()
        .groupBy("person")
        .agg(*(expr.alias(name) for name, expr in best_per_half.items()))
    )
    voter_dfs = [
        with_counts.withColumns(
            {
                name: expr.over(Window.partitionBy("person"))
                for name, expr in best_per_half.items()
            }
        ),
        hot_df.join(broadcast(hot_favourites), "person"),
    ]
    candidates = (
        when((pref["group"] != col("group")) | (pref["count"] > 1), pref)
        for pref in map(col, best_per_half)
    )
    votes = union_all(voter_dfs).select("product", greatest(*candidates).alias("vote"))
    return votes.select(
        "product", col("vote.group").alias("vote"), "vote.volume"
    ).dropna()


def _reassign_groups(
    products: DataFrame, votes: DataFrame, is_hot_product: Column, group_share: Column
) -> DataFrame:
    """Assign each product to the group with the most votes above chance. Products without votes keep their group."""

    def sum_votes(df: DataFrame) -> DataFrame:
        return df.groupBy("product", "vote", "volume").agg(
            F.sum("count").alias("count")
        )

    vote_counts = combine_by_key(
        votes.withColumn("count", lit(1)), "product", is_hot_product, sum_votes
    )
    best_group = F.max(struct(col("count") - col("buyers") * group_share, "vote"))[
        "vote"
    ]
    votes_by_product = products.join(vote_counts, "product", "left").groupBy(
        "product", "buyers"
    )
    return votes_by_product.agg(coalesce(best_group, F.min("group")).alias("group"))


def cluster_products(history: DataFrame) -> DataFrame:
    """Cluster products by label propagation and return each one's ``buyers``, ``group`` and group ``volume``.

    Purchases are bucketed by product once, so an iteration shuffles one narrow row to each buyer and at most one back.
    These rows use numeric surrogate keys for ``person``, ``product`` and ``group``; the last two preserve id order.
    The count expected from a group's share of all purchases is subtracted, so that no group absorbs all the others.
    """
    spark = history.sparkSession
    purchase_count = history.count()
    num_buckets = _bucket_count(spark, purchase_count)
    group_share = safe_divide("volume", lit(purchase_count))
    checkpoint = make_alternating_materializer(spark)
    write_bucketed = partial(
        materialize_bucketed, buckets=num_buckets, codec=DENSE_CODEC
    )
    is_hot_person_id, is_hot_product_id = (
        find_hot_keys(history, key).is_hot(key) for key in (PERSON_KEY, "product_id")
    )

    # Persons with a single product have no other product to vote for, so they get no surrogate key.
    voters = (
        history.groupBy(PERSON_KEY).agg(count("*").alias("owned")).filter("owned > 1")
    )
    voters = materialize(
        voters.withColumn("person", monotonically_increasing_id()), codec=DENSE_CODEC
    )
    persons = write_bucketed(voters, "person")
    hot_persons = broadcast(voters.filter(is_hot_person_id))
    edges = history.join(voters, PERSON_KEY, "left").select("product_id", "person")
    regular_edges = write_bucketed(edges.filter(~is_hot_product_id), "product_id")
    hot_product_edges = materialize(edges.filter(is_hot_product_id)).filter(
        is_hot_product_id
    )

    buyer_counts = union_all(
        df.groupBy("product_id").count() for df in (regular_edges, hot_product_edges)
    )
    ranked = rank_values(buyer_counts, "product_id", weight="count")
    catalog = write_bucketed(
        ranked.selectExpr("below AS product", "product_id", "ties AS buyers"), "product"
    )
    is_hot_person = col("person").isin([row.person for row in hot_persons.collect()])
    is_hot_product = col("product").isin(
        [row.product for row in catalog.filter(is_hot_product_id).collect()]
    )

    def add_ids_and_volume(products: DataFrame) -> DataFrame:
        id_lookup = catalog.select("product", "product_id")
        group_volumes = products.groupBy("group").agg(F.sum("buyers").alias("volume"))
        return products.join(id_lookup, "product").join(
            group_volumes.join(id_lookup.toDF("group", "group_id"), "group"), "group"
        )

    products = checkpoint(
        catalog.select("product", "buyers", col("product").alias("group"))
    )
    for iteration in range(_NUM_ITERATIONS):
        product_to_update = when(
            _deterministic_uniform(iteration, "product_id") < _UPDATE_FRACTION,
            col("product"),
        ).alias("product")
        labels = write_bucketed(
            add_ids_and_volume(products).select(
                "product_id", product_to_update, "group", "group_id", "volume"
            ),
            "product_id",
        )
        join_inputs = [
            (regular_edges, labels),
            (hot_product_edges, broadcast(labels.filter(is_hot_product_id))),
        ]
        labelled = union_all(
            edges_df.join(labels_df, "product_id").drop("product_id")
            for edges_df, labels_df in join_inputs
        )
        regular_df = (
            labelled.filter(~is_hot_person)
            .repartition(num_buckets, "person")
            .join(persons, "person")
        )
        hot_df = labelled.filter(is_hot_person).join(hot_persons, "person")
        products = checkpoint(
            _reassign_groups(
                products,
                _compute_group_votes(regular_df, hot_df, iteration, group_share),
                is_hot_product,
                group_share,
            )
        )
    return materialize(
        add_ids_and_volume(products).selectExpr(
            "group_id AS group", "product_id", "buyers", "volume"
        )
    )


def _rank_products(products: DataFrame) -> DataFrame:
    """Add each product's zero-based rank by buyers (``place``) and its index by group, then rank (``slot``).

    A group spans ``length`` slots from ``start``, and ``lead`` is the buyer count of its top product.
    """

    def add_rank(df: DataFrame, rank_col: str, *order_by: Column | str) -> DataFrame:
        sort_key = struct(
            struct(*order_by).alias("order"), struct(*df.columns).alias("row")
        ).alias("standing")
        return rank_values(df.select(sort_key), "standing").select(
            "standing.row.*", col("below").alias(rank_col)
        )

    ranked = add_rank(products, "place", -col("buyers"), "product_id")
    indexed = materialize(add_rank(ranked, "slot", "group", "place"))
    group_aggs = [
        F.min("slot").alias("start"),
        count("*").alias("length"),
        F.max("buyers").alias("lead"),
    ]
    return materialize(
        skew_join(
            indexed, indexed.groupBy("group").agg(*group_aggs), "group", "inner"
        ).drop("group")
    )


def _find_unowned_ranks(
    owned_ranks: DataFrame, rank: Column, group_cols: Sequence[str], limit: int
) -> DataFrame:
    """Return the owned product count (``held``) and the first ``limit`` unowned ranks (``free``) per ``group_cols``.

    ``below`` counts the owned products ranked ahead of each one, so ``rank - below`` counts the unowned ones ahead.
    The n-th unowned rank is n plus the number of owned products with at most n unowned ranks ahead.
    """
    runs = owned_ranks.groupBy(
        *group_cols, least(rank - col("below"), lit(limit)).alias("ahead")
    ).count()
    runs_by_group = runs.groupBy(*group_cols).agg(
        F.sum("count").alias("held"),
        collect_list(struct("ahead", "count")).alias("runs"),
    )

    def get_unowned_rank(n: Column) -> Column:
        preceding_runs = F.filter("runs", lambda run: run["ahead"] <= n)
        return aggregate(
            preceding_runs, n.cast("long"), lambda acc, run: acc + run["count"]
        )

    return runs_by_group.select(
        *group_cols,
        "held",
        transform(sequence(lit(0), lit(limit - 1)), get_unowned_rank).alias("free"),
    )


def _prune_candidates(unowned_ranks: DataFrame, rate: Column, limit: int) -> DataFrame:
    """Drop the unowned ranks in each of a person's groups that cannot reach that person's top ``limit``.

    A group's top product is an upper bound on its scores. Each unowned top product with a higher score in another
    group therefore reduces the number of candidates needed from this group by one.
    """
    with_bounds = unowned_ranks.withColumn("ceiling", col("lead") * rate)
    unowned_top_count = count_if(col("free")[0] == 0)
    person_window = Window.partitionBy(PERSON_KEY).orderBy(desc("ceiling"))
    higher_score_count = unowned_top_count.over(person_window) - unowned_top_count.over(
        person_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    with_limits = with_bounds.withColumn(
        "positions", greatest(limit - higher_score_count, lit(0)).cast("int")
    )
    return with_limits.withColumn("free", F.slice("free", 1, col("positions"))).select(
        *unowned_ranks.columns
    )


def recommend(
    owned: DataFrame, products: DataFrame, per_person: int
) -> tuple[DataFrame, DataFrame]:
    """Return recommendations and a popularity baseline for every person in ``owned``.

    A product's score is its buyer count times the sum of two rates: the person's purchases in its group divided by the
    group's volume, and ``PRIOR_PURCHASES`` divided by total purchases. ``owned`` must be unique by person and product.
    Both DataFrames are read more than once.
    """

    def select_top_n(
        candidates: DataFrame, score_col: str, limit: int = per_person
    ) -> DataFrame:
        return top_n_per_group(
            candidates, PERSON_KEY, [desc(score_col), "product_id"], limit, "position"
        )

    prior = PRIOR_PURCHASES / (products.agg(F.sum("buyers")).first()[0] or 1)
    rate = safe_divide("held", "volume") + prior
    ranked = _rank_products(products)
    is_hot_person = find_hot_keys(owned, PERSON_KEY).is_hot(PERSON_KEY)
    owned_ranks = skew_join(
        owned.select(PERSON_KEY, "product_id"), ranked, "product_id"
    ).drop("product_id", "buyers")
    # Sort owned products without a rank after all ranked products.
    owned_ranks = owned_ranks.fillna({"place": _UNRANKED})
    num_buckets = _bucket_count(owned.sparkSession, owned.count())
    regular_df = materialize_bucketed(
        owned_ranks.filter(~is_hot_person),
        PERSON_KEY,
        buckets=num_buckets,
        codec=DENSE_CODEC,
    )
    hot_df = materialize(owned_ranks.filter(is_hot_person)).filter(is_hot_person)

    def find_rank_gaps(
        order_col: str, rank: Column, *group_cols: str
    ) -> list[DataFrame]:
        """Find unowned ranks for regular persons within their bucket, and for hot persons across many tasks."""
        owned_ahead = (
            row_number().over(Window.partitionBy(*group_cols).orderBy(order_col)) - 1
        )
        ranked_dfs = [
            regular_df.withColumn("below", owned_ahead),
            rank_values(hot_df, order_col, group_cols),
        ]
        return [
            _find_unowned_ranks(df, rank, group_cols, per_person) for df in ranked_dfs
        ]

    global_ranks = union_all(find_rank_gaps("place", col("place"), PERSON_KEY)).select(
        PERSON_KEY, explode("free").alias("place")
    )
    global_candidates = skew_join(
        materialize(global_ranks),
        ranked.select("place", "product_id", "buyers"),
        "place",
        "inner",
    )
    baseline = materialize(select_top_n(global_candidates.drop("place"), "buyers"))

    regular_gaps, hot_gaps = find_rank_gaps(
        "slot",
        col("slot") - col("start"),
        PERSON_KEY,
        "start",
        "length",
        "lead",
        "volume",
    )
    group_ranks = union_all(
        [_prune_candidates(regular_gaps, rate, per_person), hot_gaps]
    ).withColumn("free", explode("free"))
    slots = materialize(
        group_ranks.filter("free < length").selectExpr(
            PERSON_KEY, "held", "start + free AS slot"
        )
    )
    group_candidates = skew_join(
        slots, ranked.select("slot", "product_id", "buyers", "volume"), "slot", "inner"
    )

    candidates = union_all(
        [
            group_candidates.withColumn("rate", rate),
            baseline.withColumn("rate", lit(prior)),
        ]
    )
    scored = candidates.select(
        PERSON_KEY, "product_id", (col("buyers") * col("rate")).alias("score")
    )
    # A product is a candidate at most twice, so keep twice the limit before deduplicating.
    deduplicated = (
        select_top_n(scored, "score", 2 * per_person)
        .groupBy(PERSON_KEY, "product_id")
        .agg(F.max("score").alias("score"))
    )
    return (
        select_top_n(deduplicated, "score").select(
            PERSON_KEY, "position", "product_id", "score"
        ),
        baseline,
    )


def _evaluate_hits(
    recommendations: DataFrame, holdout: DataFrame, metric_name: str
) -> DataFrame:
    """Count persons who bought a recommended product. Joining on person alone preserves ``holdout``'s bucketing."""
    product_lists = recommendations.groupBy(PERSON_KEY).agg(
        collect_list("product_id").alias("offered")
    )
    hits = holdout.join(product_lists, PERSON_KEY).filter(
        array_contains("offered", col("product_id"))
    )
    return hits.agg(count_distinct(PERSON_KEY).alias(metric_name))


def product_recommendations(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = TRAINING_CUTOFF,
    per_person: int = 5,
) -> DataFrame:
    """Write recommendations of unowned products for each high-value person, based on purchases before ``cutoff``.

    The ``quality`` folder records how many persons later bought a recommended product, along with the same count for
    the popularity baseline.
    """
    raw = open_lake(spark, lake_dir)
    output_dir = output_dir or new_run_folder(spark, "recommendations")
    purchases, addresses = run_concurrently(
        spark, [lambda: first_purchases(raw), lambda: build_segmented_addresses(raw)]
    )
    history = purchases.filter(col("bought_on") < cutoff)
    holdout = purchases.filter(col("bought_on") >= cutoff)
    owned = history.select(PERSON_KEY, "product_id").join(
        get_high_value_persons(addresses), PERSON_KEY, "left_semi"
    )
    recommendations, baseline = recommend(
        materialize(owned, codec=DENSE_CODEC), cluster_products(history), per_person
    )
    output_df = replace_folder(recommendations, f"{output_dir}/recommendations")

    hits = combine_single_rows(
        _evaluate_hits(output_df, holdout, "hits"),
        _evaluate_hits(baseline, holdout, "baseline_hits"),
    )
    metrics = replace_folder(hits, f"{output_dir}/quality").first()
    log.info(
        "%d persons later bought a recommended product, against %d for the most-bought ones",
        *metrics,
    )
    return output_df
