"""Business labels published in the marts, and the rules that assign them."""

from __future__ import annotations

import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, struct, when

# Published values that dashboards filter on.
CREDIT_CARD = "credit_card"
HIGH_VALUE = "High Value"
REGULAR = "Regular"
UNKNOWN = "unknown"
UNKNOWN_DATE = datetime.date(1970, 1, 1)
INSTALLMENT_GROUPS = (
    "No installment",
    "2-3 installments",
    "4-6 installments",
    "7+ installments",
)

# Order statuses whose payments are never recognised as revenue.
UNFULFILLED_STATUSES = ("canceled", "unavailable")

# Inclusive upper bound of each installment group except the last.
_INSTALLMENT_LIMITS = (1, 3, 6)

# Payments and customers at or above this percentile are high-value.
HIGH_VALUE_PERCENTILE = 80


def installment_group(installments_col: str = "payment_installments") -> Column:
    """Return the group label for an installment count. Zero and negative counts are treated as a single payment."""
    count = col(installments_col)
    cases = (
        when(count <= limit, label)
        for limit, label in zip(_INSTALLMENT_LIMITS, INSTALLMENT_GROUPS)
    )
    return coalesce(*cases, lit(INSTALLMENT_GROUPS[-1]))


def paid_by_card() -> Column:
    """Return whether the payment type is exactly ``credit_card``."""
    return col("payment_type") == CREDIT_CARD


def paid_in_installments() -> Column:
    """Return whether the payment has two or more installments."""
    return col("payment_installments") > 1


def is_unfulfilled() -> Column:
    """Return whether the order has an unfulfilled status, ignoring ASCII case and surrounding spaces."""
    return col("order_status").rlike(
        rf"(?i)\A *(?:{'|'.join(UNFULFILLED_STATUSES)}) *\z"
    )


def high_value_flag(threshold: Decimal | float) -> Column:
    """Return 1 for a payment at or above the threshold, otherwise 0."""
    return (col("payment_value") >= lit(threshold)).cast("int")


def value_segment(total_spent: Column, threshold: Column | Decimal) -> Column:
    """Return the customer's value segment based on total spend."""
    return when(total_spent >= lit(threshold), HIGH_VALUE).otherwise(REGULAR)


def is_high_value() -> Column:
    """Return whether the customer is in the high-value segment."""
    return col("customer_value_segment") == HIGH_VALUE


def payment_preference_key(total_spent: Column) -> Column:
    """Return a sort key whose minimum is the preferred payment type: spend descending, then name ascending."""
    return struct((-total_spent).alias("shortfall"), col("payment_type"))
