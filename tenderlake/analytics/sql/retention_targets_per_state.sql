-- uses: customer_rows, payment_rows
SELECT
    customer_state,
    row_number() OVER (
        PARTITION BY customer_state ORDER BY total_payment_value DESC, customer_unique_id, customer_city
    )::INTEGER AS state_rank,
    customer_unique_id, customer_city,
    total_payment_value::DOUBLE AS total_payment_value,
    preferred_payment_type, last_purchase_date, days_inactive
FROM customer_rows
JOIN (
    SELECT
        customer_unique_id,
        max(order_purchase_date) AS last_purchase_date,
        (max(max(order_purchase_date)) OVER () - max(order_purchase_date))::INTEGER AS days_inactive
    FROM payment_rows
    GROUP BY customer_unique_id
) USING (customer_unique_id)
WHERE customer_value_segment = 'High Value' AND customer_state <> '' AND days_inactive > 180
QUALIFY state_rank <= 100
