-- uses: place_rows
SELECT customer_state, sum(total_payment_value)::DOUBLE AS total_payment_value
FROM place_rows
GROUP BY 1
ORDER BY 2 DESC, 1
LIMIT 10
