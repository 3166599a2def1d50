-- uses: revenue_by_payment_type, avg_value_by_installment_group, top_states_by_value
-- uses: top_cities_by_high_value_customers, segment_contribution
SELECT
    'revenue_by_payment_type' AS chart,
    row_number() OVER (ORDER BY total_payment_value DESC, payment_type)::INTEGER AS position,
    payment_type AS label,
    total_payment_value AS value
FROM revenue_by_payment_type
UNION ALL
SELECT
    'avg_value_by_installment_group', row_number() OVER (ORDER BY avg_payment_value DESC, installment_group)::INTEGER,
    installment_group, avg_payment_value
FROM avg_value_by_installment_group
UNION ALL
SELECT
    'top_states_by_value', row_number() OVER (ORDER BY total_payment_value DESC, customer_state)::INTEGER,
    customer_state, total_payment_value
FROM top_states_by_value
UNION ALL
SELECT
    'top_cities_by_high_value_customers',
    row_number() OVER (ORDER BY high_value_customer_count DESC, customer_state, customer_city)::INTEGER,
    customer_state || '/' || customer_city, high_value_customer_count
FROM top_cities_by_high_value_customers
UNION ALL
SELECT
    'segment_contribution', row_number() OVER (ORDER BY total_payment_value DESC, customer_value_segment)::INTEGER,
    customer_value_segment, total_payment_value
FROM segment_contribution
