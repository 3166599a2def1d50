-- uses: typed_orders
SELECT
    order_id, customer_id, order_status, order_purchase_timestamp,
    min(load_date) OVER (PARTITION BY order_id) AS first_load_date,
    load_date AS last_load_date
FROM typed_orders
WHERE order_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY load_date DESC, customer_id, order_status, order_purchase_timestamp NULLS LAST
) = 1
