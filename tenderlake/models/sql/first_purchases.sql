-- uses: clean_orders, clean_customers, persons
-- When each person first bought each product: what recommendations are learned from and scored on.
SELECT
    customer_unique_id, product_id,
    min(order_purchase_timestamp)::DATE AS bought_on,
    coalesce(bool_or(is_high_value), false) AS is_high_value
FROM raw_order_items
JOIN clean_orders USING (order_id)
JOIN clean_customers USING (customer_id)
LEFT JOIN persons USING (customer_unique_id)
WHERE order_id <> '' AND product_id <> '' AND customer_unique_id <> '' AND order_purchase_timestamp IS NOT NULL
GROUP BY customer_unique_id, product_id
