"""Skew-aware joins and union-based alternatives to joins."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.operators.skew import HotKeys, find_hot_keys

_SALT = "_salt"


def skew_join(
    df: DataFrame,
    dimensions: DataFrame | list[DataFrame],
    join_key: str,
    how: str = "left",
    *,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to dimensions with one or a few rows per string key, salting hot keys to spread them across tasks.

    By default, ``df`` is sampled for hot keys. If it is expensive to compute, pass the ``hot`` keys of a stored table
    with a similar key distribution. Without hot keys this is a plain join, which reuses the partitioning of a
    dimension that was just aggregated. Broadcast decisions are left to Spark's size threshold.
    """
    hot = hot or find_hot_keys(df, join_key)
    joined, join_cols = (
        (df.withColumn(_SALT, hot.salt(join_key)), [join_key, _SALT])
        if hot.values
        else (df, [join_key])
    )
    for dimension in dimensions if isinstance(dimensions, list) else [dimensions]:
        joined = joined.join(
            (
                dimension.withColumn(_SALT, hot.every_salt(join_key))
                if hot.values
                else dimension
            ),
            join_cols,
            how,
        )
    return joined.drop(_SALT)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    unioned = union_all(dfs)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))
