"""Order-level features used to train the models."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tenderlake.functions.labels import paid_by_card, paid_in_installments
from tenderlake.functions.values import non_empty
from tenderlake.marts.cleaning import (
    get_booked_payments,
    has_purchase_time,
    aggregate_item_totals,
    get_order_details,
    get_orders_with_dates,
)
from tenderlake.marts.customers import (
    aggregate_by_address,
    get_high_value_persons,
    segment_addresses,
)
from tenderlake.marts.payments import with_order_totals
from tenderlake.marts.rollup import (
    PERSON_KEY,
    aggregate_account_spend,
    aggregate_order_spend,
)
from tenderlake.sinks.scratch import materialize
from tenderlake.sources.lake import RawTables

# Models are trained on purchases before this date and evaluated on purchases on or after it.
TRAINING_CUTOFF = datetime.date(2025, 7, 1)


def _build_order_facts(raw: RawTables) -> DataFrame:
    """Return payment features and item totals for each order id that has a payment."""
    card_flags = {
        "card_payments": paid_by_card().cast("int"),
        "card_plans": (paid_by_card() & paid_in_installments()).cast("int"),
    }
    return with_order_totals(
        aggregate_order_spend(
            get_booked_payments(raw["order_payments"]), extra=card_flags
        )
        .join(aggregate_item_totals(raw["order_items"]), "order_id", "left")
        .withColumns(
            {
                "used_card": col("card_payments") > 0,
                "used_installments": col("card_plans") > 0,
            }
        )
    )


def build_paid_orders(raw: RawTables) -> DataFrame:
    """Return payment features, item totals and customer details for each paid order with a purchase timestamp."""
    return _build_order_facts(raw).join(
        get_order_details(raw, PERSON_KEY, "customer_state").filter(
            has_purchase_time()
        ),
        "order_id",
    )


def aggregate_account_features(
    raw: RawTables, agg_exprs: Sequence[Column]
) -> tuple[DataFrame, DataFrame]:
    """Return paid-order aggregates for each account with a person key, along with the high-value persons.

    Both come from a single rollup. ``agg_exprs`` may reference the columns of :func:`build_paid_orders` except the
    customer columns. Orders without a purchase date are included.
    """
    accounts = aggregate_account_spend(
        raw,
        orders=get_orders_with_dates(raw["orders"]),
        per_order=_build_order_facts(raw),
        carry=agg_exprs,
    )
    identified_accounts = materialize(accounts.filter(non_empty(PERSON_KEY)))
    return identified_accounts, get_high_value_persons(
        segment_addresses(aggregate_by_address(identified_accounts))
    )
