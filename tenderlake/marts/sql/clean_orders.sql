-- uses: typed_orders
SELECT * EXCLUDE (load_date)
FROM typed_orders
QUALIFY row_number() OVER (
    PARTITION BY order_id ORDER BY customer_id, order_status, order_purchase_timestamp NULLS LAST
) = 1
