-- uses: payment_rows, customer_rows
-- The values behind each high-value threshold, with their place in ascending order.
SELECT
    *,
    row_number() OVER (PARTITION BY measure ORDER BY value) AS place,
    (4 * count(*) OVER (PARTITION BY measure) + 4) // 5 AS threshold_place
FROM (
    SELECT 'payment' AS measure, payment_value AS value FROM payment_rows
    UNION ALL
    SELECT 'customer', total_payment_value FROM customer_rows
)
