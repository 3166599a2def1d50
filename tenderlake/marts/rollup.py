"""Payment aggregations at order and account grain, applied before each join.

Most customer analyses do not need one row per payment. Pre-aggregating reduces skewed keys, such as an order with
many payments or a wholesale account with many orders, on the map side, so joins see only a few rows per key. Each
order belongs to one account, so distinct order counts can be computed as a sum.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, row_number

from tenderlake.functions.money import sum_measures
from tenderlake.functions.values import non_empty
from tenderlake.marts.cleaning import (
    get_booked_payments,
    get_order_accounts,
    deduplicate_customers,
)
from tenderlake.sources.lake import RawTables

PERSON_KEY = "customer_unique_id"
SPEND_MEASURES = ("payments", "total_orders", "total_payment_value")


def spend_measures() -> list[Column]:
    """Return the aggregate expressions that roll the standard measures up to a coarser grain."""
    return [
        *sum_measures(*SPEND_MEASURES),
        F.max("max_installments").alias("max_installments"),
    ]


def aggregate_order_spend(
    payments: DataFrame,
    group_cols: Sequence[str] = (),
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate the standard measures and sum the ``extra`` expressions by order and ``group_cols``."""
    return payments.groupBy("order_id", *group_cols).agg(
        count("*").alias("payments"),
        lit(1).alias("total_orders"),
        F.sum("payment_value").alias("total_payment_value"),
        F.max("payment_installments").alias("max_installments"),
        *(F.sum(expression).alias(name) for name, expression in (extra or {}).items()),
    )


def aggregate_order_spend_by_type(payments: DataFrame) -> DataFrame:
    """Apply :func:`aggregate_order_spend` by payment type, counting each order under only one of its types."""
    is_first_type = (
        row_number().over(Window.partitionBy("order_id").orderBy("payment_type")) == 1
    )
    return aggregate_order_spend(payments, ["payment_type"]).withColumn(
        "total_orders", is_first_type.cast("int")
    )


def aggregate_account_spend(
    raw: RawTables,
    group_cols: Sequence[str] = (),
    *,
    orders: DataFrame | None = None,
    per_order: DataFrame | None = None,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate the standard measures by account and ``group_cols``, and join each account's person key and address.

    ``group_cols`` may name columns of the payments or of ``orders``, which has one row per order and defaults to the
    order-to-account mapping. ``per_order`` overrides the default :func:`aggregate_order_spend` over all payments, and
    ``carry`` adds aggregate expressions. Payments with no matching order or account are kept, with nulls in the
    unmatched columns. An order with several payment types counts under each, so ``total_orders`` is not additive
    across payment columns.
    """
    if orders is None:
        orders = get_order_accounts(raw["orders"])
    if per_order is None:
        payment_cols = [column for column in group_cols if column not in orders.columns]
        per_order = aggregate_order_spend(
            get_booked_payments(raw["order_payments"]), payment_cols
        )
    accounts = (
        per_order.join(orders, "order_id", "left")
        .groupBy("customer_id", *group_cols)
        .agg(*spend_measures(), *carry)
    )
    return accounts.join(deduplicate_customers(raw["customers"]), "customer_id", "left")


def aggregate_person_spend(
    raw: RawTables, group_cols: Sequence[str] = (), *, orders: DataFrame | None = None
) -> DataFrame:
    """Aggregate the standard measures by identified person and ``group_cols``, across accounts and addresses."""
    accounts = aggregate_account_spend(raw, group_cols, orders=orders).filter(
        non_empty(PERSON_KEY)
    )
    return accounts.groupBy(PERSON_KEY, *group_cols).agg(*spend_measures())


def aggregate_spend_by_state(
    raw: RawTables, group_cols: Sequence[str] = (), *, orders: DataFrame | None = None
) -> DataFrame:
    """Aggregate the standard measures by state and ``group_cols``, excluding rows with no state."""
    accounts = aggregate_account_spend(raw, group_cols, orders=orders).filter(
        non_empty("customer_state")
    )
    return accounts.groupBy("customer_state", *group_cols).agg(*spend_measures())
