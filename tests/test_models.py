"""Check fitted models against brute-force fits, and predictions against held-out purchases."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col, floor, lit, md5, pmod, xxhash64

from tenderlake.catalog import TOPICS
from tenderlake.models.clusters import customer_behaviour_clusters
from tenderlake.models.features import TRAINING_CUTOFF
from tenderlake.models.least_squares import installment_effect_regression
from tenderlake.models.offers import (
    Offer,
    OfferTerms,
    payment_option_revenue_uplift,
    personalised_payment_offers,
)
from tenderlake.models.propensity import high_value_propensity, installment_propensity
from tenderlake.models.recommendations import (
    PRIOR_PURCHASES,
    cluster_products,
    product_recommendations,
    recommend,
)
from tenderlake.models.tiers import customer_value_tiers
from tenderlake.session import session_options, create_small_df
from tenderlake.sinks.scratch import materialize
from tests.compare import LARGE_DATA_OPTIONS, assert_rows, run_sql_definition, to_tuples
from tests.lakes import write_purchases_lake
from tests.metrics import measured


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_tiers_match_reference_k_means(spark, odd_lake):
    totals = np.sort(
        [
            float(spent)
            for spent in run_sql_definition("persons", odd_lake)["spent"].to_pylist()
            if spent > 0
        ]
    )
    log_totals = np.log(totals)
    centroids, tiers = (
        log_totals[
            [-(-percent * len(log_totals) // 100) - 1 for percent in (20, 50, 80, 95)]
        ],
        None,
    )
    for _ in range(20):
        tiers = np.abs(log_totals[:, None] - centroids).argmin(axis=1)
        centroids = np.array(
            [
                log_totals[tiers == tier].mean() if tier in tiers else centroids[tier]
                for tier in range(4)
            ]
        )
    totals_by_tier = {int(tier): totals[tiers == tier] for tier in set(tiers)}
    expected = [
        (tier + 1, centroids[tier], len(spend), spend.min(), spend.max(), spend.sum())
        for tier, spend in totals_by_tier.items()
    ]
    assert_rows(customer_value_tiers(spark, odd_lake), expected)


def test_identical_totals_are_assigned_to_lowest_tier(spark, tmp_path):
    lake = write_purchases_lake(
        tmp_path, [(f"u{i}", "AA", "2025-01-01", 10.1, 1) for i in range(7)]
    )
    assert_rows(
        customer_value_tiers(spark, lake), [(1, np.log(10.1), 7, 10.1, 10.1, 70.7)]
    )


def test_installment_effects_match_least_squares_with_state_fixed_effects(
    spark, odd_lake
):
    payments = (
        run_sql_definition("payment_base", odd_lake)
        .filter(pc.field("customer_state") != "")
        .to_pandas()
    )
    payments = payments.query("payment_type == 'credit_card' and payment_value > 0")
    groups = sorted(set(payments.installment_group) - {"No installment"})
    design = [payments.installment_group == group for group in groups]
    design += [
        payments.customer_state == state for state in set(payments.customer_state)
    ]
    effects = np.linalg.lstsq(
        np.array(design, dtype=float).T, np.log(payments.payment_value), rcond=None
    )[0]
    expected = [
        (group, int(mask.sum()), coef, 100 * np.expm1(coef))
        for group, mask, coef in zip(groups, design, effects)
    ]
    assert_rows(installment_effect_regression(spark, odd_lake), expected)


def test_installment_effects_are_null_when_group_is_confounded_with_state(
    spark, tmp_path
):
    day = "2025-01-01"
    lake = write_purchases_lake(
        tmp_path,
        [("u1", "AA", day, 10, 1), ("u1", "AA", day, 20, 2), ("u2", "BB", day, 90, 9)],
    )
    expected = [("2-3 installments", 1, None, None), ("7+ installments", 1, None, None)]
    assert_rows(installment_effect_regression(spark, lake), expected)


@pytest.mark.parametrize(
    ("query", "examples", "allowed_loss"),
    [
        (high_value_propensity, "first_orders", 0.03),
        (installment_propensity, "card_orders", 0.01),
    ],
)
def test_propensities_are_accurate_on_held_out_orders(
    spark, data_dir, tmp_path, query, examples, allowed_loss
):
    lake = str(data_dir / "sf0.01")
    scored = query(spark, lake, str(tmp_path)).toArrow()
    labelled = run_sql_definition(examples, lake)
    is_held_out = pc.field("order_purchase_date") >= TRAINING_CUTOFF
    assert_rows(
        scored.drop_columns("probability"),
        labelled.filter(is_held_out).drop_columns("order_purchase_date"),
    )

    _, value, label, probability = (column.to_pandas() for column in scored.columns)
    base_rate = labelled.filter(~is_held_out).column(2).to_pandas().mean()
    auc = area_under_curve(probability, label)
    brier_score = ((probability - label) ** 2).mean()
    assert probability.between(0, 1).all()
    assert auc >= area_under_curve(value, label) - allowed_loss
    assert brier_score <= 0.9 * ((base_rate - label) ** 2).mean()
    reported = spark.read.parquet(str(tmp_path / "quality")).first()
    assert (reported.auc, reported.squared_error) == pytest.approx((auc, brier_score))


def test_held_out_labels_do_not_leak_and_unseen_states_are_scored(spark, tmp_path):
    training = [
        ("u1", "AA", "2025-01-01", value, 1 if value < 50 else 6)
        for value in range(10, 100, 10)
    ]

    def predict_probabilities(holdout_installments):
        holdout = [
            ("u2", "ZZ", "2025-08-01", 15, holdout_installments),
            ("u3", None, "2025-08-01", 85, holdout_installments),
        ]
        lake = write_purchases_lake(
            tmp_path / str(holdout_installments), training + holdout
        )
        return [
            row.probability
            for row in installment_propensity(spark, lake)
            .orderBy("total_order_value")
            .collect()
        ]

    small_order_prob, large_order_prob = predict_probabilities(1)
    assert 0 < small_order_prob < large_order_prob < 1
    assert predict_probabilities(6) == pytest.approx(
        [small_order_prob, large_order_prob]
    )


def test_scored_customer_labels_do_not_leak_into_training(spark, tmp_path):
    training = [(f"u{i}", "AA", "2025-01-01", min(10 * i, 90), 1) for i in range(1, 15)]

    def score_new_customer(second_order_value):
        holdout = [
            ("new", "AA", "2025-08-01", 15, 1),
            ("new", "AA", "2025-09-01", second_order_value, 1),
        ]
        return high_value_propensity(
            spark,
            write_purchases_lake(
                tmp_path / str(second_order_value), training + holdout
            ),
        ).first()

    regular = score_new_customer(1)
    high_value = score_new_customer(500)
    assert (regular.is_high_value, high_value.is_high_value) == (False, True)
    assert high_value.probability == pytest.approx(regular.probability)


def test_clusters_are_compact_and_reproducible_from_saved_artifacts(
    spark, data_dir, tmp_path
):
    lake = str(data_dir / "sf0.01")
    clustered = customer_behaviour_clusters(spark, lake, str(tmp_path)).toArrow()
    assert_rows(
        clustered.drop_columns("cluster_id"), run_sql_definition("payment_habits", lake)
    )

    _, spent, orders, card_usage, installment_usage, cluster_ids = (
        column.to_numpy() for column in clustered.columns
    )
    features = np.column_stack(
        [np.log(spent), np.log(orders), card_usage, installment_usage]
    )
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    means = np.array([points[cluster_ids == i].mean(axis=0) for i in range(5)])

    def assign_clusters(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)

    assert (assign_clusters(means) == cluster_ids).mean() >= 0.95
    assert ((points - means[cluster_ids]) ** 2).sum() <= 0.45 * (points**2).sum()
    saved_centroids = [
        centroid
        for _, centroid in sorted(
            to_tuples(spark.read.parquet(str(tmp_path / "cluster_centres")))
        )
    ]
    assert (assign_clusters(np.array(saved_centroids)) == cluster_ids).all()
    scaling_df = spark.read.parquet(str(tmp_path / "feature_scaling")).select(
        "mean", "deviation"
    )
    assert_rows(scaling_df, list(zip(features.mean(axis=0), features.std(axis=0))))


@pytest.mark.parametrize("lake", ["sf0.1", "odd"])
def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, data_dir, odd_lake, tmp_path, lake
):
    lake_dir = odd_lake if lake == "odd" else str(data_dir / lake)
    purchased = defaultdict(set)
    holdout = defaultdict(set)
    buyer_counts = Counter()
    for customer, product, day, is_high_value in to_tuples(
        run_sql_definition("first_purchases", lake_dir)
    ):
        if day < TRAINING_CUTOFF:
            buyer_counts[product] += 1
        if is_high_value:
            (purchased if day < TRAINING_CUTOFF else holdout)[customer].add(product)
    recommendations = defaultdict(list)
    for customer, *entry in sorted(
        to_tuples(product_recommendations(spark, lake_dir, str(tmp_path)))
    ):
        recommendations[customer].append(entry)

    assert recommendations.keys() == purchased.keys()
    most_popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, entries in recommendations.items():
        ranks, products, scores = zip(*entries)
        baseline = [
            product
            for product in most_popular[: len(purchased[customer]) + 5]
            if product not in purchased[customer]
        ][:5]
        assert ranks == tuple(range(1, len(baseline) + 1))
        assert len(
            {product for product in products if product in buyer_counts}
            - purchased[customer]
        ) == len(products)
        assert list(scores) == sorted(scores, reverse=True)
        hits += bool(holdout[customer] & set(products))
        baseline_hits += bool(holdout[customer] & set(baseline))
    assert_rows(spark.read.parquet(str(tmp_path / "quality")), [(hits, baseline_hits)])
    if lake != "odd":
        assert hits >= 1.1 * baseline_hits


def test_recommendations_match_exhaustive_scoring_even_for_large_histories(spark):
    rng, purchased = random.Random(0), {
        "wholesaler": set(range(1100)),
        "has nearly all": set(range(1197)),
    }
    for i in range(600):
        group_start = 20 * rng.randrange(60)
        purchased[f"u{i}"] = {
            0,
            *rng.sample(range(group_start, group_start + 20), rng.randint(1, 12)),
        }
    purchased = {
        customer: {f"p{i}" for i in indices} for customer, indices in purchased.items()
    }
    pairs = [
        (customer, product) for customer in purchased for product in purchased[customer]
    ]
    history_df = create_small_df(
        spark, pairs, "customer_unique_id string, product_id string"
    )
    groups_df = cluster_products(history_df)
    products = {row.product_id: row for row in groups_df.collect()}
    assert len({row.group for row in products.values()}) < len(products) / 2

    expected = []
    for customer, history in purchased.items():
        group_counts = Counter(products[product].group for product in history)
        rates = {
            product: group_counts[row.group] / row.volume + PRIOR_PURCHASES / len(pairs)
            for product, row in products.items()
        }
        top_products = sorted(
            (-products[product].buyers * rate, product)
            for product, rate in rates.items()
            if product not in history
        )[:5]
        expected += [
            (customer, rank, product, -score)
            for rank, (score, product) in enumerate(top_products, 1)
        ]
    assert_rows(recommend(history_df, groups_df, 5)[0], expected)


def test_recommend_bounds_shuffle_bytes_per_purchase(spark):
    customer_index = floor(col("id") / 12)
    product_index = customer_index % 30 * 20 + pmod(xxhash64("id"), lit(20))
    ids = (
        md5(index.cast("string")).substr(1, 16)
        for index in (customer_index, product_index)
    )
    pairs = to_tuples(
        spark.range(60_000).select(*ids).toDF("person", "product").distinct()
    )
    history_df = materialize(
        create_small_df(spark, pairs, "customer_unique_id string, product_id string")
    )
    with session_options(spark, LARGE_DATA_OPTIONS), measured(spark) as metrics:
        assert (
            len(to_tuples(recommend(history_df, cluster_products(history_df), 5)[0]))
            == 5 * 5000
        )
    assert metrics["shuffled"] < 400 * len(pairs)


def test_uplift_is_attributed_to_underperforming_state(spark, tmp_path):
    day = "2025-01-01"
    leading = [("u1", "AA", day, 70, 1), ("u1", "AA", day, 105, 6)]
    lagging = [("u2", "BB", day, 75, 1), ("u2", "BB", day, 100, 1, "canceled")]
    uplift_df = payment_option_revenue_uplift(
        spark, write_purchases_lake(tmp_path, leading + lagging), causal_share=0.4
    )
    # BB is 0.5 installment orders short (average value 87.50, lift 50%), and its lost revenue exceeds its share by 50.
    expected = [("BB", 0.5 * 87.5 * 0.5 * 0.4, 50.0), ("AA", 0.0, 0.0)]
    assert_rows(
        uplift_df.select("customer_state", "installment_gain", "recovery_gain"),
        expected,
        ordered=True,
    )


def test_offers_depend_on_payment_behaviour_and_terms(spark, tmp_path):
    months = [str(date(2025, month, 1)) for month in range(1, 13)]
    purchases = [("financer", "AA", day, 100, 6) for day in months] + [
        ("payer", "AA", day, 100, 1) for day in months
    ]
    purchases += [("quiet", "AA", months[0], 100, 1)] * 12 + [
        ("small", "AA", months[0], 5, 1)
    ]
    lake = write_purchases_lake(tmp_path, purchases)

    def get_offers(terms=OfferTerms()):
        return dict(
            to_tuples(
                personalised_payment_offers(spark, lake, terms).select(
                    "customer_unique_id", "offer"
                )
            )
        )

    assert get_offers() == {
        "financer": "installments",
        "payer": "cashback",
        "quiet": "loyalty",
    }
    assert (
        get_offers(OfferTerms(installments=Offer(lift=0.01, cost=0.05)))["financer"]
        == "cashback"
    )


def test_unprofitable_offers_are_flagged_and_annualised_spend_uses_minimum_history(
    spark, tmp_path
):
    lake = write_purchases_lake(
        tmp_path, [("u1", "AA", day, 50, 1) for day in ("2025-01-01", "2025-01-11")]
    )
    default_offer = personalised_payment_offers(spark, lake).first()
    low_margin_offer = personalised_payment_offers(
        spark, lake, OfferTerms(margin=0.01, shortest_history_days=1)
    ).first()
    assert (default_offer.worthwhile, low_margin_offer.worthwhile) == (True, False)
    assert (default_offer.yearly_spend, low_margin_offer.yearly_spend) == pytest.approx(
        (100 * 365 / 180, 100 * 365 / 10)
    )


def test_every_high_value_customer_gets_one_offer(spark, odd_lake):
    offers_df = personalised_payment_offers(spark, odd_lake).where(
        "offer IS NOT NULL AND expected_profit >= 0"
    )
    high_value_customers = run_sql_definition("persons", odd_lake).filter(
        pc.field("is_high_value")
    )
    assert_rows(
        offers_df.select("customer_unique_id"),
        high_value_customers.select(["customer_unique_id"]),
    )


@pytest.mark.parametrize("query", TOPICS["Models"])
def test_models_return_no_rows_without_purchases(spark, empty_lake, query):
    assert query(spark, empty_lake).isEmpty()
