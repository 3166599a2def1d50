-- uses: readable_numbers, readable_times
SELECT
    table_name, column_name,
    count(exported) AS row_count,
    count(exported) FILTER (text IS NULL) AS null_count,
    count(text) FILTER (
        CASE kind WHEN 'time' THEN instant IS NULL WHEN 'whole' THEN whole IS NULL ELSE amount IS NULL END
    ) AS unreadable_count,
    count(*) FILTER (CASE kind WHEN 'whole' THEN whole < 0 WHEN 'amount' THEN amount < 0 END) AS negative_count
FROM (
    VALUES ('raw_orders', 'order_purchase_timestamp', 'time'),
           ('raw_order_payments', 'payment_sequential', 'whole'),
           ('raw_order_payments', 'payment_installments', 'whole'),
           ('raw_order_payments', 'payment_value', 'amount'),
           ('raw_order_items', 'price', 'amount'),
           ('raw_order_items', 'freight_value', 'amount')
) typed(table_name, column_name, kind)
LEFT JOIN (
    SELECT 'order_purchase_timestamp' AS column_name, order_purchase_timestamp AS text, 1 AS exported FROM raw_orders
    UNION ALL SELECT 'payment_sequential', payment_sequential, 1 FROM raw_order_payments
    UNION ALL SELECT 'payment_installments', payment_installments, 1 FROM raw_order_payments
    UNION ALL SELECT 'payment_value', payment_value, 1 FROM raw_order_payments
    UNION ALL SELECT 'price', price, 1 FROM raw_order_items
    UNION ALL SELECT 'freight_value', freight_value, 1 FROM raw_order_items
) USING (column_name)
LEFT JOIN readable_numbers USING (text)
LEFT JOIN readable_times USING (text)
GROUP BY table_name, column_name
