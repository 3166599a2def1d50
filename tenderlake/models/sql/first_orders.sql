-- uses: payment_rows, persons
-- Each person's first order and whether they are high-value: what the high-value model learns from and is scored on.
SELECT customer_unique_id, sum(payment_value)::DOUBLE AS first_order_value, is_high_value, order_purchase_date
FROM payment_rows JOIN persons USING (customer_unique_id)
WHERE order_purchase_date IS NOT NULL
GROUP BY customer_unique_id, is_high_value, order_id, order_purchase_timestamp, order_purchase_date
QUALIFY row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) = 1
