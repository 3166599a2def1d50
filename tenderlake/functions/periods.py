"""Date and month expressions, always in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    month,
    pmod,
    unix_seconds,
    year,
)

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def month_of(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def month_number(date: Column | str) -> Column:
    """Convert a date to a sequential month index, for counting months between dates."""
    return year(date) * 12 + month(date) - 1


def month_label(month_index: Column) -> Column:
    """Format a :func:`month_number` index as ``yyyy-MM``."""
    return format_string(
        "%04d-%02d", floor(month_index / 12), pmod(month_index, lit(12)) + 1
    )
