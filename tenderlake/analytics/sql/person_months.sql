-- uses: payment_rows
-- What each identified person paid in each month of purchase.
SELECT
    customer_unique_id,
    date_trunc('month', order_purchase_date)::DATE AS month,
    sum(payment_value) AS paid,
    count(DISTINCT order_id) AS orders,
    max(order_purchase_date) AS last_day
FROM payment_rows
WHERE customer_unique_id <> '' AND order_purchase_date IS NOT NULL
GROUP BY ALL
