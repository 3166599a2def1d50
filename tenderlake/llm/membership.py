"""Bloom filter, deduplication and sampling helpers that avoid shuffling large rows unnecessarily."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    first,
    isnotnull,
    isnull,
    lit,
    min_by,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

# Cap the filter at this many 64-bit words, regardless of key count, to keep the broadcast below 100 MB.
_FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 3


def _word_and_bits(key_col: str) -> tuple[Column, Column]:
    key_hash = xxhash64(col(key_col).cast("string"))
    positions = (
        shiftrightunsigned(key_hash, 58 - 6 * index).bitwiseAND(63)
        for index in range(_BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position.cast("int"))
        for position in positions
    )
    return pmod(key_hash, lit(_FILTER_WORDS)), reduce(
        lambda left, right: left.bitwiseOR(right), masks
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key is null or definitely absent.

    Uses a blocked Bloom filter, so ``df`` is not shuffled. False positives increase beyond roughly ten million keys,
    which affects performance but not correctness, provided that an exact match follows.
    """
    word_index, mask = _word_and_bits(key_col)
    bloom_df = keys_df.groupBy(word_index.alias("filter_word")).agg(
        bit_or(mask).alias("filter_bits")
    )
    joined_df = df.join(broadcast(bloom_df), word_index == col("filter_word"), "left")
    is_candidate = isnotnull(key_col) & col("filter_bits").bitwiseAND(mask).eqNullSafe(
        mask
    )
    return joined_df.filter(is_candidate).select(*df.columns), joined_df.filter(
        ~is_candidate
    ).select(*df.columns)


def first_per_key(df: DataFrame, key_col: str, *order_cols: str) -> DataFrame:
    """Return the first row per key in sort order, nulls last. Partial aggregation deduplicates before the shuffle."""
    sort_key = struct(
        *(field for column in order_cols for field in (isnull(column), col(column)))
    )
    payload = struct(*(column for column in df.columns if column != key_col))
    first_row = min_by(payload, sort_key) if order_cols else first(payload)
    return (
        df.groupBy(key_col).agg(first_row.alias("chosen")).select(key_col, "chosen.*")
    )


def join_texts_by_digest(texts_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Join each row of ``keys_df`` to its text on ``digest``, prefiltering the texts to reduce the shuffle."""
    candidates_df, _ = split_by_bloom_filter(
        texts_df.select("digest", "text"), keys_df, "digest"
    )
    return first_per_key(candidates_df, "digest").join(keys_df, "digest")


def bounded_sample(df: DataFrame, key_col: str, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` rows by key hash, independently of partitioning. Keys must be distinct."""
    bucket = pmod(xxhash64(key_col), lit(max(1, df.count())))
    return df.filter(bucket < max_rows).orderBy(bucket, key_col).limit(max_rows)
