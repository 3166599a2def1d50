-- uses: payment_rows
SELECT
    grouping(month, state, type)::INTEGER AS rollup_level,
    coalesce(month, 'all') AS order_purchase_month,
    coalesce(state, 'all') AS customer_state,
    coalesce(type, 'all') AS payment_type,
    count(*) AS payments,
    sum(payment_value)::DOUBLE AS total_payment_value,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT nullif(customer_unique_id, '')) AS total_customers
FROM (
    SELECT
        coalesce(order_purchase_month, 'unknown') AS month, coalesce(customer_state, '') AS state, payment_type AS type,
        payment_value, order_id, customer_unique_id
    FROM payment_rows
)
GROUP BY CUBE (month, state, type)
HAVING count(*) > 0
