"""Parse exported strings into typed values.

Every ``read_*`` function returns null for invalid input and never fails a job, regardless of the session's ANSI
mode or time zone. A regex guards each cast because Spark's casts accept many values that are invalid in an
export: ``NaN``, ``1.5d``, non-ASCII digits, or a time of day without a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    substring_index,
    trim,
    when,
)

from tenderlake.functions.money import integer_divide

AMOUNT_TYPE = "decimal(18,2)"

_DIGITS = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = rf"\A *{_DIGITS} *\z"
_NUMBER_WITH_INTEGER_PART = r"\A *[+-]?[0-9]++(?:\.[0-9]*+)? *\z"
_ANY_NUMBER = rf"\A *{_DIGITS}(?:[eE][+-]?[0-9]++)? *\z"

_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?"
_ZONE = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def _as_string(column: str) -> Column:
    return col(column).cast("string")


def text(column: str) -> Column:
    """Cast to string, replacing null with ``''`` and keeping the column name. Values are not trimmed or case-folded."""
    return coalesce(_as_string(column), lit("")).alias(column)


def non_empty(column: str) -> Column:
    """Return a predicate for non-null, non-empty strings that can be pushed down to Parquet scans."""
    return _as_string(column) != ""


def parse_double(column: str) -> Column:
    """Parse a double from ASCII digits with an optional sign, decimal point, exponent and surrounding spaces."""
    value = _as_string(column)
    return when(value.rlike(_ANY_NUMBER), value.try_cast("double"))


def _parse_decimal(column: str, decimal_type: str) -> Column:
    value = _as_string(column)
    parsed = value.try_cast(decimal_type)
    # Range-check scientific notation as a double first: rescaling 1e-999999999 as a decimal would stall the task.
    magnitude = F.abs(parse_double(column))
    zero = lit(0).cast(decimal_type)
    return (
        when(value.rlike(_PLAIN_NUMBER), parsed)
        .when(magnitude < 1e-3, zero)
        .when(magnitude < 1e20, parsed)
    )


def read_amount(column: str) -> Column:
    """Parse an amount, rounding to cents with ties away from zero. Magnitudes of 10^16 or more are out of range."""
    return _parse_decimal(column, AMOUNT_TYPE)


def read_int(column: str) -> Column:
    """Parse a signed 32-bit integer, truncating toward zero (``2.7`` becomes 2). Returns null on overflow."""
    value = _as_string(column)
    return (
        when(
            value.rlike(_NUMBER_WITH_INTEGER_PART),
            substring_index(value, ".", 1).try_cast("int"),
        )
        .when(value.rlike(_PLAIN_NUMBER), 0)
        .otherwise(
            integer_divide(_parse_decimal(column, "decimal(38,27)"), 1).try_cast("int")
        )
    )


def read_time(column: str) -> Column:
    """Parse an ISO date or timestamp with optional fractional seconds and time zone. The zone defaults to UTC."""
    value = trim(_as_string(column))
    return (
        when(value.rlike(rf"\A{_DATE}{_TIME}\z"), concat(value, lit("Z")))
        .when(value.rlike(rf"\A{_DATE}{_TIME}{_ZONE}\z"), value)
        .when(value.rlike(rf"\A{_DATE}\z"), concat(value, lit("T00:00:00Z")))
        .try_cast("timestamp")
    )


def read_zip(column: str) -> Column:
    """Parse a zip prefix of one to five digits, restoring the leading zeros that spreadsheets drop."""
    value = trim(_as_string(column))
    return when(value.rlike(r"\A[0-9]{1,5}\z"), lpad(value, 5, "0"))


def parse_amount(column: str) -> Column:
    """Parse an amount, keeping the column name. Null and invalid values default to 0."""
    return coalesce(read_amount(column), lit(0).cast(AMOUNT_TYPE)).alias(column)


def parse_integer(column: str) -> Column:
    """Parse an integer, keeping the column name. Null and invalid values default to 0."""
    return coalesce(read_int(column), lit(0)).alias(column)
