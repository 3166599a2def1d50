"""Tests for reports on small synthetic datasets with hand-calculated expected results."""

from datetime import date

import pytest

from tenderlake.analytics.installments import installment_uptake_by_basket
from tenderlake.marts.address_history import customer_address_history
from tenderlake.models.forecast import state_forecast_backtest
from tenderlake.quality.city_names import city_name_resolution
from tenderlake.reports.overview import payment_mix_shift
from tenderlake.reports.regions import premium_regions
from tests.compare import assert_rows, to_tuples
from tests.lakes import (
    make_customer,
    make_order,
    make_payment,
    write_purchases_lake,
    write_lake,
)

DAY = "2025-01-01"


def test_single_outlier_customer_does_not_make_city_premium(spark, tmp_path):
    spend_by_state = {
        "RICH": [500, 500, 500, 20],
        "MIXED": [10**6, 10, 10, 10, 10],
        "LONE": [10**7],
        "POOR": [10] * 10,
    }
    purchases = [
        (f"{state}{i}", state, DAY, value, 1)
        for state in spend_by_state
        for i, value in enumerate(spend_by_state[state])
    ]
    ranked_df = premium_regions(spark, write_purchases_lake(tmp_path, purchases))
    # Five of the 20 customers are high-value, so a prior of 10 customers adds a pseudocount of 2.5 to each city.
    expected = [
        ("RICH", 5.5 / 14, 500 / 1520),
        ("LONE", 3.5 / 11, 1.0),
        ("MIXED", 3.5 / 15, 10**6 / (10**6 + 40)),
        ("POOR", 2.5 / 20, 0.1),
    ]
    assert_rows(
        ranked_df.select("customer_state", "premium_score", "largest_buyer_share"),
        expected,
        ordered=True,
    )


def test_mix_and_size_effects_sum_to_change_in_average_payment(spark, tmp_path):
    january_payments = [
        make_payment("jan", "100"),
        make_payment("jan", "20", "voucher"),
    ]
    march_payments = [
        *[make_payment("mar", "120")] * 3,
        make_payment("mar", "40", "debit_card"),
    ]
    orders = [
        make_order("jan", "c1", "2025-01-10"),
        make_order("mar", "c1", "2025-03-10"),
    ]
    shifts = to_tuples(
        payment_mix_shift(
            spark,
            write_lake(
                tmp_path,
                orders=orders,
                order_payments=january_payments + march_payments,
            ),
        )
    )
    expected = [
        ("2025-03", "credit_card", 0.75, 120.0, 25.0, 15.0),
        ("2025-03", "debit_card", 0.25, 40.0, 10.0, 0.0),
        ("2025-03", "voucher", 0.0, None, -10.0, 0.0),
    ]
    assert_rows(shifts, expected, ordered=True)
    assert sum(
        mix_effect + size_effect for *_, mix_effect, size_effect in shifts
    ) == pytest.approx(400 / 4 - 120 / 2)


def test_basket_deciles_keep_ties_together_and_cover_all_positive_card_orders(
    spark, tmp_path
):
    baskets = [(10, 1)] * 5 + [(50, 1), (50, 2), (50, 4), (50, 1), (900, 12), (0, 3)]
    uptake_df = installment_uptake_by_basket(
        spark,
        write_purchases_lake(
            tmp_path, [("u", "AA", DAY, *basket) for basket in baskets]
        ),
    )
    expected = [
        (1, 10.0, 10.0, 5, 0.0, None),
        (6, 50.0, 50.0, 4, 0.5, 3.0),
        (10, 900.0, 900.0, 1, 1.0, 12.0),
    ]
    assert_rows(uptake_df, expected, ordered=True)


def test_backtest_excludes_holdout_months_from_training(spark, tmp_path):
    sales = {"RISING": [10, 20, 30, 40, 50], "STALLING": [10, 20, 30, 30, 30]}
    purchases = [
        (state, state, f"2025-0{month}-01", value, 1)
        for state in sales
        for month, value in enumerate(sales[state], 1)
    ]
    errors_df = state_forecast_backtest(
        spark, write_purchases_lake(tmp_path, purchases), held_out=2
    )
    assert_rows(
        errors_df,
        [("RISING", 90.0, 90.0, 0.0, 30.0), ("STALLING", 60.0, 90.0, 30.0, 0.0)],
    )


def test_returning_to_previous_address_creates_new_version(spark, tmp_path):
    address_loads = [
        (5, "alpha"),
        (5, "beta"),
        (7, "alpha"),
        (10, "beta"),
        (20, "alpha"),
    ]
    purchases = {
        "2025-01-01": "1",
        "2025-01-09 23:59:59": "2",
        "2025-01-20": "4",
        "2026-01-01": "-8",
        "never": "16",
    }
    lake = write_lake(
        tmp_path,
        customers=[
            make_customer("c", "u", city, loaded=date(2025, 1, day))
            for day, city in address_loads
        ],
        orders=[make_order(timestamp, "c", timestamp) for timestamp in purchases]
        + [make_order("stray", "unknown account")],
        order_payments=[
            make_payment(timestamp, value) for timestamp, value in purchases.items()
        ]
        + [make_payment("stray", "32")],
    )
    expected = [
        ("c", 1, "u", "alpha", "AA", date(2025, 1, 5), date(2025, 1, 10), 2, 3.0),
        ("c", 2, "u", "beta", "AA", date(2025, 1, 10), date(2025, 1, 20), 0, 0.0),
        ("c", 3, "u", "alpha", "AA", date(2025, 1, 20), None, 2, -4.0),
    ]
    assert_rows(customer_address_history(spark, lake, str(tmp_path / "out")), expected)
    assert_rows(
        spark.read.parquet(str(tmp_path / "out" / "customer_address_history")), expected
    )


def test_city_resolution_normalizes_only_case_accents_unicode_form_and_surrounding_spaces(
    spark, tmp_path
):
    # Spelling variants of each city, with the canonical spelling first.
    cities = [
        [("AA", "são"), ("aa ", " SÃO"), ("AA", "são"), ("AA", "sao ")],
        [("AA", "οδός"), ("AA", "ΟΔΟΣ")],
        [("AA", "İzmir"), ("AA", "izmir")],
        [("AA", "한"), ("AA", "한")],
        *(
            [location]
            for location in [
                ("BB", "são"),
                ("AA", "sao\t"),
                ("AA", "saø"),
                ("AA", "क"),
                ("AA", "का"),
            ]
        ),
        [("AA", " ")],
    ]
    locations = [
        location for variants in cities for location in [variants[0], *variants]
    ] + [("AA", ""), (None, "são")]
    lake = write_lake(
        tmp_path,
        customers=[
            make_customer(f"c{i}", "u" if i else "", city, state)
            for i, (state, city) in enumerate(locations)
        ],
        orders=[make_order(f"o{i}", f"c{i}") for i in range(len(locations))],
        order_payments=[make_payment(f"o{i}", "1") for i in range(len(locations))],
    )
    expected = [
        (*location, *variants[0], len(variants), 1, len(variants) + 1.0)
        for variants in cities
        for location in variants
    ]
    assert_rows(city_name_resolution(spark, lake), expected)
