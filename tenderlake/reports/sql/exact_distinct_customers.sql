-- uses: payment_rows
-- The true counts that the sketches estimate.
SELECT
    ['state_month', 'state', 'month', 'total'][grouping(state, month) + 1] AS grain,
    coalesce(state, 'all') AS customer_state,
    coalesce(month, 'all') AS order_purchase_month,
    count(*) AS payments,
    count(DISTINCT customer_unique_id) AS total_customers,
    count(DISTINCT order_id) AS total_orders
FROM (SELECT customer_state AS state, order_purchase_month AS month, customer_unique_id, order_id FROM payment_rows)
WHERE month IS NOT NULL AND state <> '' AND customer_unique_id <> ''
GROUP BY CUBE (state, month)
HAVING count(*) > 0
