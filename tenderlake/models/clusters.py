"""K-means customer segmentation by spending and payment behaviour."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    expr,
    lit,
    stddev_pop,
    struct,
    when,
)

from tenderlake.functions.labels import paid_by_card, paid_in_installments
from tenderlake.functions.money import (
    cast_decimals_to_double,
    safe_divide,
    sum_measures,
)
from tenderlake.functions.values import non_empty
from tenderlake.marts.cleaning import get_booked_payments
from tenderlake.marts.rollup import (
    PERSON_KEY,
    aggregate_account_spend,
    aggregate_order_spend,
)
from tenderlake.session import run_concurrently, create_small_df
from tenderlake.sinks.folders import write_output
from tenderlake.sinks.scratch import materialize, new_run_folder
from tenderlake.sources.lake import RawTables, open_lake

log = logging.getLogger(__name__)

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
_SEEDS = (1, 2, 3)

_FEATURES = {
    "log_total_payment_value": "ln(total_payment_value)",
    "log_total_orders": "ln(total_orders)",
    "card_share": "card_share",
    "installment_share": "installment_share",
}


def payment_habits(raw: RawTables) -> DataFrame:
    """Return total spend, order count, and card and installment payment shares per person with positive spend."""
    payment_flags = {
        "by_card": paid_by_card().cast("int"),
        "in_installments": paid_in_installments().cast("int"),
    }
    per_order = aggregate_order_spend(
        get_booked_payments(raw["order_payments"]), extra=payment_flags
    )
    accounts = aggregate_account_spend(
        raw, per_order=per_order, carry=sum_measures(*payment_flags)
    )
    persons = (
        accounts.filter(non_empty(PERSON_KEY))
        .groupBy(PERSON_KEY)
        .agg(
            *sum_measures("total_payment_value", "total_orders"),
            safe_divide(F.sum("by_card"), F.sum("payments")).alias("card_share"),
            safe_divide(F.sum("in_installments"), F.sum("payments")).alias(
                "installment_share"
            ),
        )
    )
    return cast_decimals_to_double(persons.filter("total_payment_value > 0"))


def _compute_scaling_stats(persons: DataFrame) -> list[Row]:
    """Compute each feature's mean and standard deviation. Constant features get a standard deviation of exactly 0."""
    stat_exprs = []
    for name, expression in _FEATURES.items():
        value = expr(expression)
        stddev = when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)
        stat_exprs.append(
            struct(
                lit(name).alias("feature"),
                avg(value).alias("mean"),
                stddev.alias("deviation"),
            )
        )
    return persons.agg(array(*stat_exprs)).first()[0]


def _standardise_features(scaling_stats: Sequence[Row]) -> list[Column]:
    return [
        (expr(_FEATURES[name]) - mean) / stddev if stddev else lit(0.0)
        for name, mean, stddev in scaling_stats
    ]


def _fit_centroids(
    persons: DataFrame, scaled_features: Sequence[Column], clusters: int
) -> list[list[float]]:
    vectors = persons.select(array_to_vector(array(*scaled_features)).alias("features"))
    estimators = [
        KMeans(k=clusters, seed=seed, tol=0.01, maxIter=50) for seed in _SEEDS
    ]
    models = run_concurrently(
        persons.sparkSession,
        [lambda kmeans=kmeans: kmeans.fit(vectors) for kmeans in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    log.info(
        "Squared distances to the %d cluster centres sum to %.1f",
        clusters,
        best_model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest_centroid_index(
    point: Column, centroids: Sequence[Sequence[float]]
) -> Column:
    distances = array(
        *(
            sum((point[axis] - coord) ** 2 for axis, coord in enumerate(centroid))
            for centroid in centroids
        )
    )
    return array_position(distances, array_min(distances)).cast("int") - 1


def customer_behaviour_clusters(
    spark: SparkSession, lake_dir: str, output_dir: str | None = None, clusters: int = 5
) -> DataFrame:
    """Return each person's payment features and k-means cluster, with clusters numbered by ascending spend.

    The ``feature_scaling`` and ``cluster_centres`` outputs are sufficient to assign a new customer to a cluster.
    """
    persons = materialize(payment_habits(open_lake(spark, lake_dir)))
    scaling_stats = _compute_scaling_stats(persons)
    scaled_features = _standardise_features(scaling_stats)
    all_constant = not any(feature.deviation for feature in scaling_stats)
    centroids = (
        [[0.0] * len(scaled_features)]
        if all_constant
        else _fit_centroids(persons, scaled_features, clusters)
    )

    output_dir = output_dir or new_run_folder(spark, "behaviour_clusters")
    write_output(
        create_small_df(
            spark, scaling_stats, "feature string, mean double, deviation double"
        ),
        "feature_scaling",
        output_dir,
    )
    write_output(
        create_small_df(
            spark, enumerate(centroids), "cluster_id int, centre array<double>"
        ),
        "cluster_centres",
        output_dir,
    )
    scaled_df = persons.withColumn("point", array(*scaled_features))
    return scaled_df.withColumn(
        "cluster_id", _nearest_centroid_index(col("point"), centroids)
    ).drop("point")
