-- uses: payment_rows, categorised_items
SELECT
    coalesce(category, 'unknown') AS category,
    installment_group,
    count(DISTINCT order_id) AS total_orders,
    sum(payment_value::DOUBLE * coalesce(part, 1)) AS allocated_value
FROM payment_rows
LEFT JOIN (
    SELECT order_id, category, price::DOUBLE / sum(price) OVER (PARTITION BY order_id) AS part
    FROM categorised_items
    WHERE price > 0
) USING (order_id)
GROUP BY 1, 2
