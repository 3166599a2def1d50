-- uses: customer_rows
SELECT
    customer_value_segment,
    count(*) AS total_customers,
    sum(total_payment_value)::DOUBLE AS total_payment_value,
    avg(avg_payment_value) AS avg_payment_value
FROM customer_rows
GROUP BY 1
ORDER BY 3 DESC, 1
