-- uses: payment_rows
SELECT
    payment_type, installment_group,
    count(*) AS payments,
    sum(payment_value)::DOUBLE AS total_payment_value,
    avg(payment_value)::DOUBLE AS avg_payment_value
FROM payment_rows
GROUP BY ALL
