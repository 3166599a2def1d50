-- uses: payment_rows
SELECT
    order_id, customer_id, customer_unique_id, customer_city, customer_state, order_status,
    order_purchase_date, order_purchase_month,
    payment_sequential, payment_type, payment_installments, installment_group,
    payment_value::DOUBLE AS payment_value,
    total_item_value::DOUBLE AS total_item_value,
    total_freight_value::DOUBLE AS total_freight_value,
    total_order_value::DOUBLE AS total_order_value
FROM payment_rows
