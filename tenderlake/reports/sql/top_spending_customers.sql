-- uses: customer_value_mart
SELECT *
FROM customer_value_mart
ORDER BY total_payment_value DESC, customer_unique_id, customer_city, customer_state
LIMIT 10
