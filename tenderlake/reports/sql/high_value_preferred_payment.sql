-- uses: customer_rows
SELECT preferred_payment_type, count(*) AS total_customers
FROM customer_rows
WHERE customer_value_segment = 'High Value'
GROUP BY 1
ORDER BY 2 DESC, 1
