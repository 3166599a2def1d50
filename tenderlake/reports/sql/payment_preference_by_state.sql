-- uses: payment_rows
SELECT
    customer_state, payment_type,
    count(*) AS payments,
    sum(payment_value)::DOUBLE AS total_payment_value,
    sum(payment_value)::DOUBLE / nullif(sum(sum(payment_value)) OVER (PARTITION BY customer_state), 0) AS value_share,
    row_number() OVER (PARTITION BY customer_state ORDER BY sum(payment_value) DESC, payment_type)::INTEGER
        AS preference_rank
FROM payment_rows
WHERE customer_state <> ''
GROUP BY customer_state, payment_type
ORDER BY customer_state, preference_rank
