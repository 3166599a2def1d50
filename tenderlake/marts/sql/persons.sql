-- uses: customer_rows
-- Each identified person over all their addresses.
SELECT
    customer_unique_id,
    count(*) AS addresses,
    sum(total_payment_value) AS spent,
    bool_or(customer_value_segment = 'High Value') AS is_high_value
FROM customer_rows
GROUP BY customer_unique_id
