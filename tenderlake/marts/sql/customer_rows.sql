-- uses: payment_rows, preferred_payment
-- The customer mart in exact cents.
SELECT
    customer_unique_id, customer_city, customer_state,
    sum(payment_value) AS total_payment_value,
    count(DISTINCT order_id) AS total_orders,
    (sum(payment_value) * 100)::DOUBLE / (count(*) * 100) AS avg_payment_value,
    preferred_payment_type,
    max(payment_installments) AS max_installments,
    if(sum(payment_value) >= quantile_disc(sum(payment_value), 0.8) OVER (), 'High Value', 'Regular')
        AS customer_value_segment
FROM payment_rows JOIN preferred_payment USING (customer_unique_id)
WHERE customer_unique_id <> ''
GROUP BY customer_unique_id, customer_city, customer_state, preferred_payment_type
