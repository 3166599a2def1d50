-- uses: order_payments_mart
SELECT * REPLACE (
    coalesce(customer_id, '') AS customer_id,
    coalesce(customer_unique_id, '') AS customer_unique_id,
    coalesce(customer_city, '') AS customer_city,
    coalesce(customer_state, '') AS customer_state,
    coalesce(order_status, '') AS order_status
)
FROM order_payments_mart
WHERE payment_sequential >= 0 AND payment_installments >= 0
