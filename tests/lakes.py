"""Builders for small raw test lakes. All rows are synthetic."""

from __future__ import annotations

import datetime
import random
from collections import defaultdict
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DAY = datetime.date(2025, 1, 11)

COLUMNS = {
    "customers": "customer_id customer_unique_id customer_zip_code_prefix customer_city customer_state load_date",
    "orders": "order_id customer_id order_status order_purchase_timestamp order_approved_at load_date",
    "order_payments": "order_id payment_sequential payment_type payment_installments payment_value load_date",
    "order_items": "order_id order_item_id product_id seller_id price freight_value load_date",
    "order_reviews": "review_id order_id review_score review_comment review_created_at load_date",
    "products": "product_id product_category_name product_weight_g",
    "sellers": "seller_id seller_zip_code_prefix seller_city seller_state",
    "geolocation": "geolocation_zip_code_prefix geolocation_lat geolocation_lng geolocation_city geolocation_state",
    "category_translation": "product_category_name product_category_name_english",
}


def make_customer(
    customer_id, unique_id, city="alpha", state="AA", zip_prefix="01000", loaded=DAY
) -> tuple:
    return customer_id, unique_id, zip_prefix, city, state, loaded


def make_order(
    order_id,
    customer_id,
    purchased="2025-01-10 12:00:00",
    status="delivered",
    approved=None,
    loaded=DAY,
) -> tuple:
    return order_id, customer_id, status, purchased, approved, loaded


def make_payment(
    order_id,
    value,
    payment_type="credit_card",
    installments="1",
    sequential="1",
    loaded=DAY,
) -> tuple:
    return order_id, sequential, payment_type, installments, value, loaded


def make_item(
    order_id, price, freight="0", product="p1", seller="s1", loaded=DAY
) -> tuple:
    return order_id, "1", product, seller, price, freight, loaded


def as_table(table: str, rows: Sequence[tuple]) -> pa.Table:
    """Convert raw table rows to an Arrow table. All columns except ``load_date`` are strings."""
    schema = pa.schema(
        (name, pa.date32() if name == "load_date" else pa.string())
        for name in COLUMNS[table].split()
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_lake(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write a lake with the given rows. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in COLUMNS:
        pq.write_table(
            as_table(table, tables.get(table, [])), folder / f"raw_{table}.parquet"
        )
    return str(folder)


def write_purchases_lake(folder, purchases):
    """Write a lake with one credit card order per ``(customer_id, state, day, value, installments[, status])``."""
    tables = defaultdict(list)
    for i, (customer_id, state, day, value, installments, *status) in enumerate(
        purchases
    ):
        tables["customers"].append(make_customer(customer_id, customer_id, state=state))
        tables["orders"].append(make_order(f"o{i}", customer_id, day, *status))
        tables["order_payments"].append(
            make_payment(f"o{i}", str(value), installments=str(installments))
        )
        tables["order_items"].append(
            make_item(f"o{i}", str(value), product=f"p{i % 3}")
        )
    return write_lake(folder, **tables)


def read_lake(lake_dir: str) -> dict[str, list[tuple]]:
    """Read the rows of every table in a lake, keyed by table name."""
    tables = {
        table: pq.read_table(f"{lake_dir}/raw_{table}.parquet") for table in COLUMNS
    }
    return {
        table: [
            tuple(row.values())
            for row in arrow_table.select(COLUMNS[table].split()).to_pylist()
        ]
        for table, arrow_table in tables.items()
    }


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Sample rows from small value pools to produce many ties, conflicts, duplicates, missing and unparseable values.

    The data is skewed: a third of each table shares one hot key.
    """
    choice = random.Random(seed).choice

    def make_id_pool(prefix: str, count: int) -> list[str | None]:
        pool = [f"{prefix}{i}" for i in range(count)] + [
            None,
            "",
            f"{prefix}1 ",
            f"{prefix.upper()}1",
        ]
        return pool + [f"{prefix}0"] * (len(pool) // 2)

    customer_ids = make_id_pool("c", 50)
    unique_ids = make_id_pool("u", 40)
    order_ids = make_id_pool("o", 120)
    product_ids = make_id_pool("p", 12)
    seller_ids = make_id_pool("s", 5)
    dates = [
        datetime.date(2024, 11, 25) + datetime.timedelta(offset)
        for offset in (0, 6, 7, 8, 39, 40, 230, 370, 371, 410)
    ]
    timestamps = [
        f"{day}{suffix}"
        for day in dates
        for suffix in ("", " 09:30:00", "T23:30:00.25-03:00", "T10:00:00Z ")
    ]
    timestamps += [
        None,
        "",
        "2025-02-30 10:00:00",
        "31/01/2024 10:15",
        "0000-00-00 00:00:00",
    ]
    amounts = [
        "10",
        "10.00",
        "1e1",
        "20.005",
        " 35.5 ",
        "99.99",
        "1250.10",
        "48000",
        "-10",
        "0",
        None,
        "NaN",
        "1,5",
    ]
    counts = [
        "1",
        "1",
        "2",
        "2.7",
        "3",
        "4",
        " 6 ",
        "7",
        "24",
        "121",
        "0",
        "-1",
        "3x",
        "1e10",
        None,
    ]
    payment_types = ["credit_card"] * 5 + [
        "voucher",
        "bank_transfer",
        "Voucher",
        "credit_card ",
        "unknown",
        "all",
        "",
        None,
    ]
    statuses = [
        "delivered",
        "delivered",
        "shipped",
        "canceled",
        " UNAVAILABLE ",
        "",
        None,
    ]
    cities = [
        "alpha",
        "alpha",
        "Alpha",
        "são",
        "são",
        "Ａ",
        "\U0001d400",
        "a/b",
        "",
        None,
    ]
    states = ["AA", "AA", "AA", "BB", "BB", "aa", "", None]
    zip_prefixes = [
        "01000",
        "1000",
        " 7 ",
        "00042",
        "43",
        "44",
        "99999",
        "123456",
        "1x",
        "",
        None,
    ]
    coordinates = [
        "0",
        "-0.0",
        "0.05",
        "0.050001",
        "-0.025",
        "0.1",
        "1e-1",
        "90",
        "-180",
        "181",
        "north",
        None,
    ]
    categories = ["casa", "CASA", "livros", "unknown", "", None]

    def sample_rows(count: int, *pools: Sequence) -> list[tuple]:
        sampled = [tuple(map(choice, pools)) for _ in range(count)]
        return sampled + sampled[: count // 10]

    # Give the hot order and its customer one valid record that sorts first, so they keep their timestamp and unique ID.
    hot_order = make_order("o0", "c0", "2024-11-25 00:00:00", "", loaded=dates[0])
    orders = sample_rows(
        260, order_ids, customer_ids, statuses, timestamps, timestamps, dates
    )
    customers = sample_rows(
        110, customer_ids, unique_ids, zip_prefixes, cities, states, dates
    )
    return {
        "customers": [make_customer("c0", "u0", loaded=dates[0])]
        + [row for row in customers if row[0] != "c0" or row[1]],
        "orders": [hot_order]
        + [row for row in orders if row[0] != "o0" or (row[1] or "") > "c0"],
        "order_payments": sample_rows(
            500, order_ids, counts, payment_types, counts, amounts, dates
        ),
        "order_items": sample_rows(
            600, order_ids, counts, product_ids, seller_ids, amounts, amounts, dates
        ),
        "order_reviews": sample_rows(
            120, ["r1"], order_ids, counts, [None], timestamps, dates
        ),
        "products": sample_rows(25, product_ids, categories, counts),
        "sellers": sample_rows(12, seller_ids, zip_prefixes, cities, states),
        "geolocation": sample_rows(
            150, zip_prefixes, coordinates, coordinates, cities, states
        ),
        "category_translation": sample_rows(8, categories, ["home", "books", "", None]),
    }
