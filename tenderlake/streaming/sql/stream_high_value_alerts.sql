-- uses: payment_rows
SELECT
    order_id, payment_sequential, payment_type,
    payment_value::DOUBLE AS payment_value,
    load_date,
    cut::DOUBLE AS threshold
FROM payment_rows
JOIN (
    SELECT month, quantile_disc(payment_value, 0.8) AS cut
    FROM (SELECT DISTINCT date_trunc('month', load_date) AS month FROM payment_rows)
    JOIN payment_rows ON load_date < month
    GROUP BY month
) ON date_trunc('month', load_date) = month
WHERE payment_value >= cut
