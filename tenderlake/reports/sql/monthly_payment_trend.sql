-- uses: payment_rows
SELECT
    coalesce(order_purchase_month, 'unknown') AS order_purchase_month,
    sum(payment_value)::DOUBLE AS total_payment_value,
    count(DISTINCT order_id) AS total_orders
FROM payment_rows
GROUP BY 1
ORDER BY 1
