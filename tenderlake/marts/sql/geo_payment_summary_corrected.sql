-- uses: payment_rows, persons
SELECT
    customer_state, customer_city,
    count(DISTINCT customer_unique_id) AS total_customers,
    count(DISTINCT order_id) AS total_orders,
    sum(payment_value)::DOUBLE AS total_payment_value,
    avg(payment_value)::DOUBLE AS avg_payment_value,
    count(DISTINCT customer_unique_id) FILTER (is_high_value) AS high_value_customer_count
FROM payment_rows LEFT JOIN persons USING (customer_unique_id)
WHERE customer_state <> ''
GROUP BY customer_state, customer_city
