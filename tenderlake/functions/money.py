"""Money arithmetic.

Amounts are summed, ranked and compared as decimals, so results do not depend on row order or partitioning. They are
cast to double, the type published in the marts, only on output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when
from pyspark.sql.types import DecimalType

TOTAL_TYPE = "decimal(38,2)"


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column


def to_decimal_amount(column: Column | str) -> Column:
    """Cast an amount to a decimal with exact cents. Also accepts double columns from stored marts."""
    return _to_column(column).cast(TOTAL_TYPE)


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum a column, optionally over only the rows matching ``where``. An empty sum is 0."""
    value = _to_column(column) if where is None else when(where, _to_column(column))
    return coalesce(F.sum(value), lit(0))


def sum_measures(*columns: str) -> list[Column]:
    """Return aggregates that roll up additive measures to a coarser grain, preserving column names."""
    return [F.sum(column).alias(column) for column in columns]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def mean_amount(amount: Column | str, count: Column | str) -> Column:
    """Divide a total by a count. Whole cents are exact as doubles, so equal means produce identical doubles."""
    return safe_divide(_to_column(amount) * 100, _to_column(count) * 100)


def integer_divide(numerator: Column, denominator: Column | int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", numerator, lit(denominator))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, preserving row order."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
