-- uses: readable_times
SELECT
    coalesce(order_id, '') AS order_id,
    coalesce(customer_id, '') AS customer_id,
    coalesce(order_status, '') AS order_status,
    instant AS order_purchase_timestamp,
    load_date
FROM raw_orders LEFT JOIN readable_times ON order_purchase_timestamp = text
