-- uses: payment_rows, customer_rows, persons
SELECT
    coalesce(sum(payment_value), 0)::DOUBLE AS total_payment_value,
    avg(payment_value)::DOUBLE AS avg_payment_value,
    (SELECT count(*) FROM customer_rows WHERE customer_value_segment = 'High Value') AS high_value_rows,
    (SELECT count(*) FROM persons WHERE is_high_value) AS high_value_customers,
    100 * sum(if(payment_type = 'credit_card', payment_value, 0))::DOUBLE / nullif(sum(payment_value), 0)
        AS credit_card_share_pct
FROM payment_rows
