-- uses: payment_rows
-- The figures by which persons are clustered.
SELECT
    customer_unique_id,
    sum(payment_value)::DOUBLE AS total_payment_value,
    count(DISTINCT order_id) AS total_orders,
    avg((payment_type = 'credit_card')::INTEGER) AS card_share,
    avg((payment_installments >= 2)::INTEGER) AS installment_share
FROM payment_rows
WHERE customer_unique_id <> ''
GROUP BY customer_unique_id
HAVING sum(payment_value) > 0
