-- uses: typed_orders
SELECT
    date_trunc('hour', order_purchase_timestamp) AS window_start,
    date_trunc('hour', order_purchase_timestamp) + INTERVAL 1 HOUR AS window_end,
    count(DISTINCT (order_id, order_purchase_timestamp)) AS total_orders
FROM typed_orders
WHERE order_id <> '' AND load_date <= order_purchase_timestamp::DATE + 7
GROUP BY 1, 2
