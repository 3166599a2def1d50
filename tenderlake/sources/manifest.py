"""The tables, columns and file names expected in a delivery."""

# A delivery is rejected if a required export is missing. Optional exports are landed when present.
REQUIRED_TABLES = (
    "customers",
    "orders",
    "order_payments",
    "order_items",
    "geolocation",
)
OPTIONAL_TABLES = (
    "category_translation",
    "closed_deals",
    "mql",
    "order_reviews",
    "products",
    "sellers",
)
KNOWN_TABLES = REQUIRED_TABLES + OPTIONAL_TABLES

# The columns that the four marts read.
MART_INPUT_COLUMNS = {
    "customers": (
        "customer_id",
        "customer_unique_id",
        "customer_city",
        "customer_state",
    ),
    "orders": ("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    "order_payments": (
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ),
    "order_items": ("order_id", "price", "freight_value"),
}


def export_name(table: str) -> str:
    """Return the exact file name expected for a table's export."""
    return f"{table}.csv"
