-- uses: payment_rows, persons
-- The summary per city in exact cents, with each payment weighted by its person's number of addresses.
SELECT
    customer_state, customer_city,
    count(DISTINCT customer_unique_id) AS total_customers,
    count(DISTINCT order_id) AS total_orders,
    sum(payment_value * coalesce(addresses, 1)) AS total_payment_value,
    sum(payment_value * coalesce(addresses, 1) * 100)::DOUBLE / sum(coalesce(addresses, 1) * 100) AS avg_payment_value,
    count(DISTINCT customer_unique_id) FILTER (is_high_value) AS high_value_customer_count
FROM payment_rows LEFT JOIN persons USING (customer_unique_id)
WHERE customer_state <> ''
GROUP BY customer_state, customer_city
