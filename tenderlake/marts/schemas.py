"""The published names, columns, types and sort orders of the four marts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tenderlake.errors import SchemaMismatchError


@dataclass(frozen=True, eq=False)
class Mart:
    """The schema and sort order of a mart, shared by its Parquet directory and its warehouse table."""

    name: str
    columns: dict[str, str]
    sort_keys: tuple[str, ...]
    value_column: str = "total_payment_value"

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())

    def columns_of(self, *dtypes: str) -> list[str]:
        return [column for column, dtype in self.columns.items() if dtype in dtypes]

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the mart's columns in schema order. Raise ``SchemaMismatchError`` if any are missing."""
        input_cols = df.columns
        missing_cols = [column for column in self.columns if column not in input_cols]
        if missing_cols:
            raise SchemaMismatchError(
                f"Rows for {self.name} lack {', '.join(missing_cols)}"
            )
        return df.selectExpr(
            *(
                f"CAST({column} AS {dtype}) AS {column}"
                for column, dtype in self.columns.items()
            )
        )


ORDER_PAYMENTS = Mart(
    name="finance_order_payments_mart",
    columns={
        "order_id": "string",
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_city": "string",
        "customer_state": "string",
        "order_status": "string",
        "order_purchase_date": "date",
        "order_purchase_month": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "installment_group": "string",
        "payment_value": "double",
        "price": "double",
        "freight_value": "double",
        "total_item_value": "double",
        "total_freight_value": "double",
        "total_order_value": "double",
        "high_value_order_flag": "int",
    },
    sort_keys=("order_purchase_date", "customer_state", "payment_type", "order_id"),
    value_column="payment_value",
)

CUSTOMER_VALUE = Mart(
    name="finance_customer_value_mart",
    columns={
        "customer_unique_id": "string",
        "customer_city": "string",
        "customer_state": "string",
        "total_payment_value": "double",
        "total_orders": "bigint",
        "avg_payment_value": "double",
        "preferred_payment_type": "string",
        "max_installments": "int",
        "customer_value_segment": "string",
    },
    sort_keys=("customer_value_segment", "customer_state", "total_payment_value"),
)

PAYMENT_METHODS = Mart(
    name="finance_payment_method_summary",
    columns={
        "payment_type": "string",
        "installment_group": "string",
        "total_orders": "bigint",
        "total_payment_value": "double",
        "avg_payment_value": "double",
        "high_value_order_count": "bigint",
    },
    sort_keys=("payment_type", "installment_group"),
)

GEO_PAYMENTS = Mart(
    name="finance_geo_payment_summary",
    columns={
        "customer_state": "string",
        "customer_city": "string",
        "total_customers": "bigint",
        "total_orders": "bigint",
        "total_payment_value": "double",
        "avg_payment_value": "double",
        "high_value_customer_count": "bigint",
    },
    sort_keys=("customer_state", "customer_city"),
)

MARTS = (ORDER_PAYMENTS, CUSTOMER_VALUE, PAYMENT_METHODS, GEO_PAYMENTS)
