"""Deduplication and top-N selection per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, xxhash64

_SALT_BUCKETS = 1024


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep, whole, the row of each key that is smallest by the other columns in their order, nulls first.

    This is an aggregate, so copies collapse before the shuffle, and the choice is the same in every run.
    """
    value_cols = [column for column in df.columns if column != key]
    return (
        df.groupBy(key)
        .agg(F.min(struct(*value_cols)).alias("kept"))
        .select(key, "kept.*")
    )


def top_n_per_group(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies a small limit within each task before the shuffle. For limits too large for that optimization, each
    group is salted and limited per salt bucket first, so a hot group is never sent to a single task in full.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(rank_col, row_number).filter(
            col(rank_col) <= limit
        )

    if limit >= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df, group_col, pmod(xxhash64(*df.columns), lit(_SALT_BUCKETS))
        )
    return rank_and_limit(df, group_col)
