"""Least squares regression of payment value on installments, using sufficient statistics aggregated in one pass."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, count_if, log

from tenderlake.analytics.installments import get_card_charges_with_state
from tenderlake.functions.labels import INSTALLMENT_GROUPS
from tenderlake.functions.money import total
from tenderlake.session import create_small_df
from tenderlake.sources.lake import open_lake


def _build_normal_equations(
    charges: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return payment counts, pairwise within-state overlap and state-demeaned log value sums by installment group."""
    groups = range(len(INSTALLMENT_GROUPS))
    group_conditions = [col("installment_group") == name for name in INSTALLMENT_GROUPS]
    log_value = log("payment_value")
    state_stats = charges.groupBy("customer_state").agg(
        count("*").alias("size"),
        avg(log_value).alias("mean"),
        array(*(count_if(condition) for condition in group_conditions)).alias("sizes"),
        array(
            *(total(log_value, where=condition) for condition in group_conditions)
        ).alias("logs"),
    )
    group_sizes = col("sizes")
    log_sums = col("logs")
    totals = state_stats.agg(
        array(*(total(group_sizes[g]) for g in groups)),
        array(
            *(
                array(
                    *(
                        total(group_sizes[g] / col("size") * group_sizes[h])
                        for h in groups
                    )
                )
                for g in groups
            )
        ),
        array(*(total(log_sums[g] - group_sizes[g] * col("mean")) for g in groups)),
    )
    payment_counts, overlap, demeaned_sums = map(np.array, totals.first())
    return payment_counts, overlap, demeaned_sums


def installment_effect_regression(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Estimate each installment group's uplift in card payment value over single payments, controlling for state.

    Regresses log value on state fixed effects and an indicator per group. Demeaning removes the fixed effects, which
    leaves three equations regardless of the number of states. The result shows association, not causation.
    """
    payment_counts, overlap, demeaned_sums = _build_normal_equations(
        get_card_charges_with_state(open_lake(spark, lake_dir))
    )
    fitted_groups = [
        group for group in range(1, len(INSTALLMENT_GROUPS)) if payment_counts[group]
    ]
    # A coefficient is identifiable only if shared states connect its group to the single-payment baseline.
    connected_to_baseline = np.linalg.matrix_power(
        overlap > 0, len(INSTALLMENT_GROUPS)
    )[0]
    effects: list[tuple] = [(None, None)] * len(fitted_groups)
    if fitted_groups and connected_to_baseline[fitted_groups].all():
        gram_matrix = (np.diag(payment_counts) - overlap)[
            np.ix_(fitted_groups, fitted_groups)
        ]
        effects = [
            (float(coef), 100 * math.expm1(coef))
            for coef in np.linalg.solve(gram_matrix, demeaned_sums[fitted_groups])
        ]
    rows = [
        (INSTALLMENT_GROUPS[group], int(payment_counts[group]), *effect)
        for group, effect in zip(fitted_groups, effects)
    ]
    return create_small_df(
        spark,
        rows,
        "installment_group string, payments bigint, coefficient double, uplift_pct double",
    )
