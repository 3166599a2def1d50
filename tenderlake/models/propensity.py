"""Logistic regression propensity models for high-value customers and installment use.

Each model is trained on data before a cutoff, saved, and reloaded to score data on or after the cutoff.
"""

from __future__ import annotations

import datetime
import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    FeatureHasher,
    SQLTransformer,
    VarianceThresholdSelector,
    VectorAssembler,
)
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    log1p,
    percentile_approx,
    struct,
    when,
)

from tenderlake.functions.money import cast_decimals_to_double, safe_divide
from tenderlake.marts.rollup import PERSON_KEY
from tenderlake.models.features import (
    TRAINING_CUTOFF,
    aggregate_account_features,
    build_paid_orders,
)
from tenderlake.operators.quantiles import rank_values
from tenderlake.operators.selection import deduplicate_by_key
from tenderlake.sinks.folders import replace_folder
from tenderlake.sinks.scratch import materialize, new_run_folder
from tenderlake.sources.lake import open_lake

log = logging.getLogger(__name__)

# States are hashed to keep the model size fixed regardless of how many spellings the exports contain.
_STATE_HASH_BUCKETS = 256
# Ridge penalty expressed as a prior weight in rows, so regularisation weakens as the training set grows.
_PRIOR_ROWS = 50
# Scales up the spline terms so that they are penalised less than the other features.
_SPLINE_SCALE = 10
_KNOT_QUANTILES = [0.3, 0.6, 0.8, 0.9, 0.95]


def _log_amount(amount_col: str) -> Column:
    return log1p(greatest(amount_col, lit(0)))


def _fit_model(
    train_df: DataFrame, features: Sequence[str]
) -> tuple[PipelineModel, float]:
    """Fit ``label`` on a linear spline of ``size``, the state and ``features``. Return the model and the base rate.

    Iteratively reweighted least squares needs only a few passes over the data, whereas a gradient method takes dozens.
    If there is only one class or ``size`` is constant, the model just predicts the smoothed base rate.
    """
    row_count, positive_count, size_varies, knots = train_df.agg(
        count("*"),
        count_if(col("label") == 1),
        F.min("size") < F.max("size"),
        percentile_approx("size", _KNOT_QUANTILES),
    ).first()
    if positive_count in (0, row_count) or not size_varies:
        base_rate = (positive_count + 1) / (row_count + 2)
        return (
            PipelineModel(
                [
                    SQLTransformer(
                        statement=f"SELECT *, {base_rate!r}D AS probability FROM __THIS__"
                    )
                ]
            ),
            base_rate,
        )
    spline_terms = {
        f"bend_{i}": f"{_SPLINE_SCALE} * greatest(size - {knot!r}D, 0)"
        for i, knot in enumerate([0.0, *knots])
    }
    spline_sql = ", ".join(
        f"{expression} AS {name}" for name, expression in spline_terms.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {spline_sql} FROM __THIS__"),
        FeatureHasher(
            inputCols=["customer_state"],
            outputCol="state",
            numFeatures=_STATE_HASH_BUCKETS,
        ),
        VectorAssembler(
            inputCols=[*spline_terms, *features, "state"], outputCol="candidates"
        ),
        VarianceThresholdSelector(featuresCol="candidates", outputCol="features"),
        GeneralizedLinearRegression(
            family="binomial",
            regParam=_PRIOR_ROWS / row_count,
            tol=0.01,
            predictionCol="probability",
        ),
    ]
    return Pipeline(stages=stages).fit(train_df), positive_count / row_count


def score(model_path: str, examples: DataFrame) -> DataFrame:
    """Add a ``probability`` column predicted by a saved model. Unseen and missing states are supported."""
    return (
        PipelineModel.load(model_path)
        .transform(examples)
        .select(*examples.columns, "probability")
    )


def evaluate_predictions(scores: DataFrame, base_rate: float) -> DataFrame:
    """Compute the row count, ROC AUC, and mean squared error of the model and of a constant ``base_rate`` baseline.

    AUC is the Mann-Whitney statistic, computed from exact ranks with ties averaged.
    """
    label = col("label")
    probability = col("probability")
    positive_counts = scores.groupBy("probability").agg(F.sum(label).alias("positives"))
    ranked_scores = positive_counts.join(
        rank_values(scores, "probability"), "probability"
    )
    positives = col("positives")
    negatives = col("ties") - col("positives")

    def mean_squared_error(prediction: Column) -> Column:
        return safe_divide(
            F.sum(positives * (1 - prediction) ** 2 + negatives * prediction**2),
            F.sum("ties"),
        )

    u_statistic = (
        F.sum(positives * (col("below") + col("ties") / 2)) - F.sum(positives) ** 2 / 2
    )
    return ranked_scores.agg(
        coalesce(F.sum("ties"), lit(0)).alias("rows"),
        safe_divide(u_statistic, F.sum(positives) * F.sum(negatives)).alias("auc"),
        mean_squared_error(probability).alias("squared_error"),
        mean_squared_error(lit(base_rate)).alias("baseline_squared_error"),
    )


def _train_and_score(
    examples: DataFrame, features: Sequence[str], cutoff: datetime.date, output_dir: str
) -> DataFrame:
    """Train a model, write ``model``, ``scores`` and ``quality`` to ``output_dir``, and return the holdout scores."""
    examples = materialize(examples)
    is_train = col("order_purchase_date") < cutoff
    model, base_rate = _fit_model(examples.filter(is_train), features)
    model.write().overwrite().save(f"{output_dir}/model")
    scores = replace_folder(
        score(f"{output_dir}/model", examples.filter(~is_train)), f"{output_dir}/scores"
    )
    metrics = replace_folder(
        evaluate_predictions(scores, base_rate), f"{output_dir}/quality"
    )
    log.info("Quality on the rows from %s on: %s", cutoff, metrics.first().asDict())
    return scores


def high_value_propensity(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict high-value probability from the first order alone, for persons acquired on or after ``cutoff``."""
    features = ["basket_gap", "used_card", "used_installments"]
    order_struct = struct(
        "order_purchase_timestamp",
        "order_id",
        "order_purchase_date",
        col("total_payment_value").alias("first_order_value"),
        (_log_amount("total_order_value") - _log_amount("total_payment_value")).alias(
            "basket_gap"
        ),
        "used_card",
        "used_installments",
    )
    first_order = F.min(when(isnotnull("order_purchase_date"), order_struct)).alias(
        "order"
    )
    accounts, high_value_persons = aggregate_account_features(
        open_lake(spark, lake_dir), [first_order]
    )
    examples = (
        deduplicate_by_key(
            accounts.filter(isnotnull("order")).select(
                PERSON_KEY, "order.*", "customer_state"
            ),
            PERSON_KEY,
        )
        .join(high_value_persons, PERSON_KEY, "left")
        .fillna({"is_high_value": False})
        .withColumns(
            {
                "size": _log_amount("first_order_value"),
                "label": col("is_high_value").cast("double"),
            }
        )
    )
    scores = _train_and_score(
        examples,
        features,
        cutoff,
        output_dir or new_run_folder(spark, "high_value_propensity"),
    )
    return cast_decimals_to_double(
        scores.select(PERSON_KEY, "first_order_value", "is_high_value", "probability")
    )


def installment_propensity(
    spark: SparkSession,
    lake_dir: str,
    output_dir: str | None = None,
    cutoff: datetime.date = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict installment probability for each card order on or after ``cutoff``, using features known at checkout."""
    orders = build_paid_orders(open_lake(spark, lake_dir)).filter(
        "used_card AND total_order_value > 0"
    )
    freight_value = F.abs("total_freight_value")
    item_value = F.abs("total_item_value")
    examples = orders.select(
        "order_id",
        "order_purchase_date",
        "total_order_value",
        "used_installments",
        "customer_state",
        safe_divide(freight_value, freight_value + item_value).alias("freight_share"),
        _log_amount("total_order_value").alias("size"),
        col("used_installments").cast("double").alias("label"),
    )
    output_dir = output_dir or new_run_folder(spark, "installment_propensity")
    scores = _train_and_score(examples, ["freight_share"], cutoff, output_dir)
    return cast_decimals_to_double(
        scores.select(
            "order_id", "total_order_value", "used_installments", "probability"
        )
    )
