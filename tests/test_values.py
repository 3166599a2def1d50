"""Tests for parsing numbers, timestamps and zip codes. The malformed inputs are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tenderlake.functions.labels import installment_group
from tenderlake.functions.periods import month_label, month_number, utc_date
from tenderlake.functions.values import read_amount, read_int, read_time, read_zip
from tenderlake.session import session_options, create_small_df
from tests.compare import to_tuples

INVALID_NUMBERS = (
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "1.5d",
    "0x10",
    "129,90",
    "$ 9.90",
    "3x",
    "٣",
    "\t4",
    "4\n",
    "1e",
)

AMOUNT_CASES = {
    "129.90": Decimal("129.90"),
    " 4 ": Decimal(4),
    "+.5": Decimal("0.50"),
    "5.": Decimal(5),
    "1.299000000e+02": Decimal("129.90"),
    "2.675": Decimal("2.68"),
    "-0.005": Decimal("-0.01"),
    "0.004" + "9" * 60: Decimal(0),
    "0" * 60 + "7": Decimal(7),
    "9999999999999999.99": Decimal("9999999999999999.99"),
    "1e-999999999": Decimal(0),
    "0e999999999": Decimal(0),
    **dict.fromkeys(
        ("9999999999999999.995", "-1e16", "1e999999999", "9" * 60, *INVALID_NUMBERS)
    ),
}
INTEGER_CASES = {
    "3": 3,
    "2.0": 2,
    "2.7": 2,
    "-2.7": -2,
    "-0.9": 0,
    " +4 ": 4,
    "1.29e2": 129,
    "2.99999999999999999999": 2,
    " 2." + "9" * 60: 2,
    "2147483647.9": 2147483647,
    "-2147483648": -2147483648,
    **dict.fromkeys(("2147483648", "1e10", "1e999999999", *INVALID_NUMBERS)),
}
TIMESTAMP_CASES = {
    "2024-01-31": datetime(2024, 1, 31),
    " 2024-01-31 10:15:00 ": datetime(2024, 1, 31, 10, 15),
    "2024-01-31T10:15:00.25Z": datetime(2024, 1, 31, 10, 15, 0, 250_000),
    "2024-01-31T23:15:00-03:00": datetime(2024, 2, 1, 2, 15),
    **dict.fromkeys(
        (
            None,
            "",
            "now",
            "10:15:00",
            "31/01/2024 10:15",
            "2024-02-30 10:00:00",
            "2024-01-31 25:00:00",
        )
    ),
}
ZIP_CASES = {
    "01234": "01234",
    " 42 ": "00042",
    **dict.fromkeys((None, "", "123456", "12-3", "٣")),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("read", "cases"),
    [
        (read_amount, AMOUNT_CASES),
        (read_int, INTEGER_CASES),
        (read_time, TIMESTAMP_CASES),
        (read_zip, ZIP_CASES),
    ],
)
def test_parses_valid_strings_and_returns_null_for_invalid(spark, read, cases, ansi):
    with session_options(spark, {"spark.sql.ansi.enabled": ansi}):
        df = create_small_df(
            spark, [(text,) for text in cases], "text string"
        ).repartition(1)
        assert dict(to_tuples(df.select("text", read("text")))) == cases


def test_installment_group_boundaries(spark):
    counts_by_group = {
        "No installment": (-1, 0, 1),
        "2-3 installments": (2, 3),
        "4-6 installments": (4, 6),
        "7+ installments": (7, 99),
    }
    expected = {
        count: group for group, counts in counts_by_group.items() for count in counts
    }
    df = create_small_df(
        spark, [(count,) for count in expected], "payment_installments int"
    )
    assert dict(to_tuples(df.select("*", installment_group()))) == expected


def test_dates_and_months_use_utc(spark):
    df = create_small_df(
        spark, [("2024-12-31 23:59:59.9",), ("1969-12-31 23:59:59.5",)], "text string"
    )
    date_col = utc_date(read_time("text"))
    assert to_tuples(df.select(date_col, month_label(month_number(date_col) + 1))) == [
        (date(2024, 12, 31), "2025-01"),
        (date(1969, 12, 31), "1970-01"),
    ]
