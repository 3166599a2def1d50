-- uses: payment_rows
SELECT
    installment_group,
    count(*) AS payments,
    sum(payment_value)::DOUBLE AS total_payment_value,
    avg(payment_value)::DOUBLE AS avg_payment_value,
    avg(high_value_order_flag) AS high_value_rate
FROM payment_rows
WHERE payment_type = 'credit_card'
GROUP BY 1
ORDER BY 1
