"""Hot key detection and salting for skewed shuffles."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id, when

from tenderlake.functions.values import text

# A key is hot, and is split by salting, when it would fill more than a quarter of an average partition.
_SPLITS_PER_PARTITION = 4
# Sampled rows per split, giving a sampling error of about 10% for a key at the threshold.
_SAMPLES_PER_SPLIT = 100


@dataclass(frozen=True)
class HotKeys:
    """Hot key values whose rows are spread over ``pieces`` salt buckets. ``''`` also represents null."""

    values: frozenset[str]
    pieces: int

    def is_hot(self, key: str) -> Column:
        """Return a predicate that matches rows with a hot key."""
        return text(key).isin(sorted(self.values))

    def salt(self, key: str) -> Column:
        """Return the salt for a row on the large side of a join.

        The salt is derived from the partition id, which spreads duplicate rows and, unlike a random number, is stable
        across task retries.
        """
        return when(self.is_hot(key), spark_partition_id() % self.pieces).otherwise(0)

    def every_salt(self, key: str) -> Column:
        """Return a generator column that replicates a dimension row once per salt value of its key."""
        return explode(
            sequence(lit(0), when(self.is_hot(key), self.pieces - 1).otherwise(0))
        )


def find_hot_keys(df: DataFrame, key: str, row_count: int | None = None) -> HotKeys:
    """Detect the hot values of ``key`` by sampling. None are returned if the shuffle needs no salting.

    The sample size depends on the number of shuffle partitions rather than the data size, so only a few keys per
    partition can be collected. Sampling affects only how rows are partitioned, never which rows a join returns.

    Sizing the sample requires an extra pass unless ``row_count`` is given. This may be a pre-filter count, in which
    case key frequencies are measured against the unfiltered total.
    """
    if row_count is None:
        row_count = df.count()
    num_splits = _SPLITS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sample_size = num_splits * _SAMPLES_PER_SPLIT
    sample = df.select(text(key)).sample(
        sample_size / max(row_count, sample_size), seed=0
    )
    hot_key_counts = dict(
        sample.groupBy(key).count().filter(col("count") > _SAMPLES_PER_SPLIT).collect()
    )
    return HotKeys(
        frozenset(hot_key_counts),
        math.ceil(max(hot_key_counts.values(), default=1) / _SAMPLES_PER_SPLIT),
    )


def combine_by_key(
    df: DataFrame,
    key: str,
    is_hot: Column,
    combine: Callable[[DataFrame], DataFrame],
    num_partitions: int | None = None,
) -> DataFrame:
    """Aggregate by ``key`` and additional columns in one shuffle, leaving the result partitioned by ``key`` alone.

    Rows with hot keys are pre-aggregated map-side, so ``combine`` must accept its own output as input.
    """
    pre_aggregated = combine(df.filter(is_hot))
    unioned = df.filter(~is_hot).select(*pre_aggregated.columns).union(pre_aggregated)
    return combine(
        unioned.repartition(num_partitions, key)
        if num_partitions
        else unioned.repartition(key)
    )
