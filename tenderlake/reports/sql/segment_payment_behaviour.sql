-- uses: payment_rows, persons
SELECT
    if(is_high_value, 'High Value', 'Regular') AS customer_value_segment,
    payment_type,
    count(*) AS payments,
    sum(payment_value)::DOUBLE AS total_payment_value,
    avg(payment_value)::DOUBLE AS avg_payment_value,
    sum(payment_value)::DOUBLE / nullif(sum(sum(payment_value)) OVER (PARTITION BY is_high_value), 0) AS value_share
FROM payment_rows JOIN persons USING (customer_unique_id)
GROUP BY is_high_value, payment_type
ORDER BY 1, 2
