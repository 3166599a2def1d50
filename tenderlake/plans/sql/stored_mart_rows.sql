-- uses: payment_rows, customer_rows, payment_method_summary, place_rows
-- One row per row of any mart, and one without a value for an empty mart.
SELECT *
FROM (
    VALUES ('finance_order_payments_mart'), ('finance_customer_value_mart'),
           ('finance_payment_method_summary'), ('finance_geo_payment_summary')
) marts(table_name)
LEFT JOIN (
    SELECT
        'finance_order_payments_mart' AS table_name,
        payment_value AS value,
        high_value_order_flag AS high_value,
        payment_sequential >= 0 AND payment_installments >= 0 AS loaded
    FROM payment_rows
    UNION ALL
    SELECT
        'finance_customer_value_mart', total_payment_value,
        (customer_value_segment = 'High Value')::INTEGER, max_installments >= 0
    FROM customer_rows
    UNION ALL
    SELECT 'finance_payment_method_summary', total_payment_value::DECIMAL(38, 2), high_value_order_count, true
    FROM payment_method_summary
    UNION ALL
    SELECT 'finance_geo_payment_summary', total_payment_value, high_value_customer_count, true
    FROM place_rows
) USING (table_name)
