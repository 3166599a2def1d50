-- uses: typed_payments, clean_orders, clean_customers, typed_items
-- Every payment that names an order, with its context, in exact cents.
SELECT
    order_id, customer_id, customer_unique_id, customer_city, customer_state, order_status,
    order_purchase_timestamp::DATE AS order_purchase_date,
    strftime(order_purchase_timestamp, '%Y-%m') AS order_purchase_month,
    payment_sequential, payment_type, payment_installments,
    CASE
        WHEN payment_installments > 6 THEN '7+ installments'
        WHEN payment_installments > 3 THEN '4-6 installments'
        WHEN payment_installments > 1 THEN '2-3 installments'
        ELSE 'No installment'
    END AS installment_group,
    payment_value,
    coalesce(items, 0) AS total_item_value,
    coalesce(freight, 0) AS total_freight_value,
    coalesce(items + freight, 0) AS total_order_value,
    (payment_value >= quantile_disc(payment_value, 0.8) OVER ())::INTEGER AS high_value_order_flag,
    order_purchase_timestamp,
    load_date
FROM typed_payments
LEFT JOIN clean_orders USING (order_id)
LEFT JOIN clean_customers USING (customer_id)
LEFT JOIN (
    SELECT order_id, sum(price) AS items, sum(freight_value) AS freight FROM typed_items GROUP BY order_id
) USING (order_id)
WHERE order_id <> ''
