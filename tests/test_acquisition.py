"""Tests for the seller acquisition funnel on synthetic deliveries, and against a Python reference on sample data."""

import re
from collections import defaultdict
from contextlib import suppress
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean

from tenderlake.analytics.acquisition import seller_acquisition_funnel
from tenderlake.session import session_options
from tests.compare import LARGE_DATA_OPTIONS, assert_rows
from tests.deliveries import read_accepted_files, make_complete_delivery, write_drops

LEADS = b"""Mql Id,First Contact Date,Origin
a,2025-01-05,search
a,2025-01-01T23:00:00-03:00,fair
b,2025-01-20,search
c,31/01/2025,
d,2025-01-01,search
,2025-01-01,orphan
"""
DEALS = b"""mql_id,seller_id,won_date
b,s1,2025-01-10
a,s1,2025-01-10
b,s2,2025-01-12
stranger,s2,2024-01-01
c,s3,never
"""
ORDERS = b"""order_id,customer_id,order_purchase_timestamp
before,c,2025-01-09 23:59:59
at,c,2025-01-10
after,c,2025-02-01
after,d,2024-01-01
untimed,c,
,c,2025-02-01
"""
ITEMS = b"""order_id,seller_id,price
before,s1,1000
at,s1,10.005
at,s2,1000
after,s2,7
after,s3,1000
untimed,s1,1000
,s1,1000
"""


def test_attributes_sellers_to_earliest_deal_and_deduplicates_all_but_order_items(
    spark, tmp_path
):
    files = make_complete_delivery(
        mql=LEADS, closed_deals=DEALS, orders=ORDERS, order_items=ITEMS
    )
    drops_dir = write_drops(
        tmp_path, {1: files, 2: files, 3: {"mql.csv": b"mql_id,origin\nz,refused\n"}}
    )
    expected = [
        ("fair", 1, 1, 8.0, 1, 20.02),
        ("search", 2, 1, -10.0, 1, 14.0),
        ("unknown", 1, 1, None, 0, 0.0),
    ]
    assert_rows(seller_acquisition_funnel(spark, drops_dir), expected)


def test_treats_missing_tables_as_empty_and_missing_columns_as_null(
    spark, tmp_path, empty_lake
):
    drops_dir = write_drops(tmp_path, {1: make_complete_delivery(mql=b"mql_id\na\n")})
    assert_rows(
        seller_acquisition_funnel(spark, drops_dir), [("unknown", 1, 0, None, 0, 0.0)]
    )
    assert seller_acquisition_funnel(spark, empty_lake).isEmpty()


def parse_timestamp(text):
    with suppress(ValueError):
        timestamp = datetime.fromisoformat((text or "").strip(" "))
        return timestamp.replace(tzinfo=timestamp.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )


def parse_amount(text):
    is_valid = (
        re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text or "")
        and abs(float(text)) < 1e16
    )
    return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP) if is_valid else 0


def reference_funnel(drops_dir):
    tables = defaultdict(list)
    for (_, table), file in read_accepted_files(drops_dir).items():
        tables[table] += [defaultdict(lambda: None, record) for record in file.records]

    def get_min_per_key(table, key_column, value_fn):
        values_by_key = defaultdict(list)
        for row in tables[table]:
            if row[key_column] and value_fn(row):
                values_by_key[row[key_column]].append(value_fn(row))
        return {key: min(values) for key, values in values_by_key.items()}

    def deal_sort_key(row):
        return (
            row["mql_id"] in leads
            and parse_timestamp(row["won_date"])
            and (parse_timestamp(row["won_date"]), row["mql_id"])
        )

    def order_sort_key(row):
        purchased_at = parse_timestamp(row["order_purchase_timestamp"])
        return (
            row["customer_id"] or "",
            row["order_status"] or "",
            purchased_at is None,
            purchased_at,
        )

    origins = get_min_per_key("mql", "mql_id", lambda row: row["origin"])
    leads = {
        row["mql_id"]: origins.get(row["mql_id"], "unknown")
        for row in tables["mql"]
        if row["mql_id"]
    }
    contacted_at = get_min_per_key(
        "mql", "mql_id", lambda row: parse_timestamp(row["first_contact_date"])
    )
    won_at = get_min_per_key(
        "closed_deals", "mql_id", lambda row: parse_timestamp(row["won_date"])
    )
    first_deals = get_min_per_key("closed_deals", "seller_id", deal_sort_key)
    orders = get_min_per_key("orders", "order_id", order_sort_key)
    sales_by_seller = dict.fromkeys(first_deals, 0)
    for row in tables["order_items"]:
        purchased_at = orders.get(row["order_id"], [None])[-1]
        if (
            purchased_at
            and row["seller_id"] in first_deals
            and purchased_at >= first_deals[row["seller_id"]][0]
        ):
            sales_by_seller[row["seller_id"]] += parse_amount(row["price"])
    for origin in set(leads.values()):
        origin_leads = {lead for lead in leads if leads[lead] == origin}
        days_to_close = [
            (won_at[lead].date() - contacted_at[lead].date()).days
            for lead in origin_leads & set(won_at) & set(contacted_at)
        ]
        sales = [
            sales_by_seller[seller]
            for seller, (_, lead) in first_deals.items()
            if lead in origin_leads
        ]
        converted_leads = origin_leads & {
            row["mql_id"] for row in tables["closed_deals"]
        }
        yield origin, len(origin_leads), len(converted_leads), (
            fmean(days_to_close) if days_to_close else None
        ), len(sales), float(sum(sales))


def test_funnel_matches_python_reference_on_sample_data(spark, data_dir):
    drops_dir = str(data_dir / "sf0.01")
    expected = list(reference_funnel(drops_dir))
    assert sum(row[-1] for row in expected) > 0
    with session_options(spark, LARGE_DATA_OPTIONS):
        assert_rows(seller_acquisition_funnel(spark, drops_dir), expected)
