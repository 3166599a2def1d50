"""Distributed percentiles and ranks that never collect all values into one task or the driver.

The p-th percentile is the smallest value that at least p% of the values do not exceed, without interpolation.
Spark's exact percentile functions keep all distinct values of a group in one task's memory; these do not.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    log,
    percentile_approx,
    signum,
    spark_partition_id,
    when,
)

from tenderlake.functions.money import to_decimal_amount
from tenderlake.sinks.scratch import materialize

SKETCH_ACCURACY = 10_000

_EXACT_BELOW = 1_000
_BUCKETS_PER_LOG_UNIT = 128
_BUCKETS_PER_REFINEMENT = 8_192


@dataclass(frozen=True)
class Percentile:
    """A percentile of ``count`` values, or 0 for empty input. ``at_or_above`` is None for approximate results."""

    value: Decimal | int
    count: int
    at_or_above: int | None = None


@dataclass(frozen=True)
class _Bracket:
    """A range that contains the target value, with the number of values below the range."""

    low: Decimal | int
    high: Decimal | int
    below: int


def _build_histogram(values: DataFrame, bucket: Column) -> pa.Table:
    """Return the count, minimum and maximum of each bucket, sorted by bucket. Null buckets are dropped."""
    grouped = values.select("value", bucket.alias("bucket")).groupBy("bucket")
    bucket_stats = grouped.agg(
        F.count("*").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return bucket_stats.toArrow().drop_null().sort_by("bucket")


def _find_bracket(histogram: pa.Table, rank: int, count_below: int) -> _Bracket:
    counts = histogram["size"].to_numpy()
    cumulative_counts = count_below + np.cumsum(counts)
    index = int(np.searchsorted(cumulative_counts, rank))
    return _Bracket(
        histogram["low"][index].as_py(),
        histogram["high"][index].as_py(),
        int(cumulative_counts[index] - counts[index]),
    )


def _initial_bucket() -> Column:
    """Bucket small amounts by cent and larger ones logarithmically, giving under 225,000 buckets for any decimals."""
    value = col("value").cast("double")
    log_bucket = signum(value) * (
        _EXACT_BELOW + floor(log(F.abs(value)) * _BUCKETS_PER_LOG_UNIT)
    )
    return when(F.abs(value) < _EXACT_BELOW, value).otherwise(log_bucket)


def _refine_brackets(
    values: DataFrame, brackets: dict[int, _Bracket]
) -> dict[int, _Bracket]:
    """Narrow the brackets of all target ranks by a factor of several thousand in a single pass."""
    value = col("value")
    stride = _BUCKETS_PER_REFINEMENT + 1
    bracket_offsets = {
        bracket: index * stride
        for index, bracket in enumerate(dict.fromkeys(brackets.values()))
    }
    bucket_exprs = []
    for bracket, offset in bracket_offsets.items():
        fraction = (value - lit(bracket.low)).cast("double") / float(
            bracket.high - bracket.low
        )
        in_bracket = value.between(lit(bracket.low), lit(bracket.high))
        bucket_exprs.append(
            when(in_bracket, offset + floor(fraction * _BUCKETS_PER_REFINEMENT))
        )
    histogram = _build_histogram(values, coalesce(*bucket_exprs))
    offset_per_bucket = histogram["bucket"].to_numpy() // stride * stride
    return {
        rank: _find_bracket(
            histogram.filter(offset_per_bucket == bracket_offsets[bracket]),
            rank,
            bracket.below,
        )
        for rank, bracket in brackets.items()
    }


def exact_percentiles(
    rows: DataFrame, column: Column | str, percents: Sequence[float]
) -> list[Percentile]:
    """Compute exact percentiles of amounts or integers over a whole table. Nulls are ignored.

    Each pass is a map-side aggregation into a histogram of bounded size, and the next pass refines only the bucket
    that contains the target rank. Typical amounts need one pass; materialize expensive input beforehand.
    """
    if not all(0 <= percent <= 100 for percent in percents):
        raise ValueError(
            f"Percentiles must lie between 0 and 100, not {list(percents)}"
        )
    values = rows.select(column).toDF("value")
    histogram = _build_histogram(values, _initial_bucket())
    count = int(histogram["size"].to_numpy().sum())
    if count == 0:
        return [Percentile(Decimal(0), 0, 0) for _ in percents]
    target_ranks = [
        max(1, math.ceil(Fraction(str(percent)) * count / 100)) for percent in percents
    ]
    brackets = {rank: _find_bracket(histogram, rank, 0) for rank in target_ranks}
    while unresolved := {
        rank: bracket
        for rank, bracket in brackets.items()
        if bracket.low != bracket.high
    }:
        brackets |= _refine_brackets(values, unresolved)
    return [
        Percentile(brackets[rank].low, count, count - brackets[rank].below)
        for rank in target_ranks
    ]


def percentile(
    rows: DataFrame, column: str, percent: float, method: str = "exact"
) -> Percentile:
    """Compute one percentile: ``exact``, or ``approx`` from a one-pass sketch with rank error of at most 1 in 10,000."""
    if method == "exact":
        return exact_percentiles(rows, column, [percent])[0]
    if method != "approx":
        raise ValueError(
            f"Unknown percentile method {method!r}: use 'exact' or 'approx'"
        )
    value, count = rows.agg(
        percentile_approx(to_decimal_amount(column), percent / 100, SKETCH_ACCURACY),
        F.count(column),
    ).first()
    return Percentile(value or Decimal(0), count)


def percentile_band(
    rows: DataFrame, column: Column, percents: Sequence[float]
) -> Column:
    """Return each row's band, 1 plus the number of exact percentiles that it exceeds, without sorting the rows."""
    boundaries = exact_percentiles(rows, column, percents)
    return 1 + sum(
        (column > lit(boundary.value)).cast("int") for boundary in boundaries
    )


def rank_values(
    rows: DataFrame,
    value_col: str,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Rank values within each group, returning one row per group and distinct value.

    ``ties`` counts the rows with that value, ``below`` the rows with a smaller value and ``group_rows`` all rows in the
    group. If ``weight`` is given, counts are weighted by that column. Group keys and values must not be null.

    The distinct values are range-partitioned. The rank is a running count within each partition plus the sizes of the
    preceding partitions, so a group of any size is spread over as many tasks as it needs.
    """
    value_counts = rows.groupBy(*group_cols, value_col).agg(
        (F.sum(weight) if weight else F.count("*")).alias("ties")
    )
    partitioned = materialize(
        value_counts.repartitionByRange(*group_cols, value_col).withColumn(
            "slice", spark_partition_id()
        )
    )
    # This window processes one row per range partition, regardless of the number of values.
    group_window = Window.partitionBy(*group_cols)
    partition_sizes = partitioned.groupBy(*group_cols, "slice").agg(
        F.sum("ties").alias("size")
    )
    offsets = partition_sizes.select(
        *group_cols,
        "slice",
        (F.sum("size").over(group_window.orderBy("slice")) - col("size")).alias(
            "offset"
        ),
        F.sum("size").over(group_window).alias("group_rows"),
    )
    running_count = F.sum("ties").over(
        Window.partitionBy(*group_cols, "slice").orderBy(value_col)
    )
    count_below = col("offset") + running_count - col("ties")
    return partitioned.join(offsets, [*group_cols, "slice"]).select(
        *group_cols, value_col, "ties", count_below.alias("below"), "group_rows"
    )


def ranked_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate expression for each group's exact percentile over the output of :func:`rank_values`."""
    reaches_percentile = (col("below") + col("ties")) * 100 >= col(
        "group_rows"
    ) * percent
    return F.min(when(reaches_percentile, col(value_col)))
