-- uses: payment_rows, preferred_payment
SELECT
    customer_unique_id,
    sum(payment_value)::DOUBLE AS total_payment_value,
    count(DISTINCT order_id) AS total_orders,
    max(payment_installments) AS max_installments,
    preferred_payment_type,
    max(order_purchase_date) AS last_purchase_date
FROM payment_rows JOIN preferred_payment USING (customer_unique_id)
WHERE customer_unique_id <> ''
GROUP BY customer_unique_id, preferred_payment_type
