-- uses: typed_customers, typed_orders, typed_payments, clean_customers, clean_orders
SELECT 'customers_without_id' AS check_name, count(*) AS failures FROM typed_customers WHERE customer_id = ''
UNION ALL
SELECT 'orders_without_id', count(*) FROM typed_orders WHERE order_id = ''
UNION ALL
SELECT 'payments_without_id', count(*) FROM typed_payments WHERE order_id = ''
UNION ALL
SELECT 'customer_ids_conflicting', count(DISTINCT customer_id)
FROM (FROM typed_customers EXCEPT FROM clean_customers) WHERE customer_id <> ''
UNION ALL
SELECT 'order_ids_conflicting', count(DISTINCT order_id)
FROM (SELECT * EXCLUDE (load_date) FROM typed_orders EXCEPT FROM clean_orders) WHERE order_id <> ''
UNION ALL
SELECT 'orders_without_customer', count(*)
FROM clean_orders ANTI JOIN clean_customers USING (customer_id) WHERE order_id <> ''
UNION ALL
SELECT 'orders_without_payment', count(*)
FROM clean_orders ANTI JOIN typed_payments USING (order_id) WHERE order_id <> ''
UNION ALL
SELECT 'payments_without_order', count(*)
FROM raw_order_payments ANTI JOIN raw_orders USING (order_id) WHERE order_id <> ''
UNION ALL
SELECT 'items_without_order', count(*)
FROM raw_order_items ANTI JOIN raw_orders USING (order_id) WHERE order_id <> ''
UNION ALL
SELECT 'payments_repeated', count(*) - count(DISTINCT (order_id, payment_sequential))
FROM typed_payments WHERE order_id <> ''
