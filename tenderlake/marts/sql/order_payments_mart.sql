-- uses: payment_rows
SELECT
    order_id, customer_id, customer_unique_id, customer_city, customer_state, order_status,
    coalesce(order_purchase_date, DATE '1970-01-01') AS order_purchase_date,
    coalesce(order_purchase_month, 'unknown') AS order_purchase_month,
    payment_sequential, payment_type, payment_installments, installment_group,
    payment_value::DOUBLE AS payment_value,
    total_item_value::DOUBLE AS price,
    total_freight_value::DOUBLE AS freight_value,
    total_item_value::DOUBLE AS total_item_value,
    total_freight_value::DOUBLE AS total_freight_value,
    total_order_value::DOUBLE AS total_order_value,
    high_value_order_flag
FROM payment_rows
