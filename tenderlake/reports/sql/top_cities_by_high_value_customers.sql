-- uses: geo_payment_summary
SELECT customer_state, customer_city, high_value_customer_count, total_payment_value
FROM geo_payment_summary
ORDER BY 3 DESC, 1, 2
LIMIT 10
