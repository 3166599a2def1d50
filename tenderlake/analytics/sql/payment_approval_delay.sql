-- uses: payment_rows, readable_times
SELECT
    payment_type,
    count(*) AS total_orders,
    count(*) FILTER (delay >= 0) AS approved_orders,
    avg(delay) FILTER (delay >= 0) AS avg_seconds,
    quantile_disc(delay, 0.5) FILTER (delay >= 0) AS p50_seconds,
    quantile_disc(delay, 0.9) FILTER (delay >= 0) AS p90_seconds
FROM (
    SELECT DISTINCT order_id, payment_type, (epoch_us(approval) - epoch_us(order_purchase_timestamp)) / 1e6 AS delay
    FROM payment_rows
    LEFT JOIN (
        SELECT order_id, min(instant) AS approval
        FROM raw_orders JOIN readable_times ON order_approved_at = text GROUP BY order_id
    ) USING (order_id)
    WHERE order_purchase_date IS NOT NULL
)
GROUP BY payment_type
