"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    from_json,
    get,
    inline,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    substring,
    transform,
    translate,
)
from pyspark.sql.types import ArrayType, StructType

from tenderlake.functions.values import text

# Only ASCII whitespace separates words: the space character and code points 9 to 13.
WORD = r"\S+"


def sanitise_text(column: str) -> Column:
    """Make a column safe to decode in Python, keeping its name. Null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(text(column)).alias(column)


def ascii_lower(value: Column) -> Column:
    """Lowercase A to Z and leave all other characters unchanged."""
    return translate(value, ascii_uppercase, ascii_lowercase)


def extract_matches(value: Column | str, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping regex matches, from left to right."""
    return regexp_extract_all(value, lit(pattern), group)


def digest(value: Column) -> Column:
    """Return the first 128 bits of the SHA-256 hash as a hex string, for use as a compact key."""
    return substring(sha2(value.cast("string"), 256), 1, 32)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Build a small config table as a literal in the query plan, so it needs neither Python workers nor Arrow."""
    struct = StructType.fromDDL(schema)
    records = json.dumps([dict(zip(struct.names, row, strict=True)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(records), ArrayType(struct)))
    )


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Catalyst inlines projected expressions into downstream filters and lambdas, which can re-split a text once per
    word. Wrapping the expressions in a generator prevents this.
    """
    return rows.select(
        "*",
        inline(
            array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running totals of a non-negative integer array by doubling: O(n log n), versus O(n^2) for appending."""

    def apply_step(acc: Column, step: Column) -> Column:
        offset = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    return aggregate(
        sequence(lit(0), log2(size(values) + 1).cast("int")), values, apply_step
    )
