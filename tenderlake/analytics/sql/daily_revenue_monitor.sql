-- uses: payment_rows
WITH trading AS (
    SELECT customer_state, order_purchase_date, sum(payment_value) AS paid
    FROM payment_rows
    WHERE customer_state <> '' AND order_purchase_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT
        customer_state,
        unnest(generate_series(min(order_purchase_date), max(order_purchase_date), INTERVAL 1 DAY))::DATE
            AS order_purchase_date
    FROM trading
    GROUP BY customer_state
), days AS (
    SELECT
        customer_state, order_purchase_date,
        coalesce(paid, 0)::DOUBLE AS total_payment_value,
        list(coalesce(paid, 0)) OVER (
            PARTITION BY customer_state ORDER BY order_purchase_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING
        ) AS earlier
    FROM calendar LEFT JOIN trading USING (customer_state, order_purchase_date)
)
SELECT
    * EXCLUDE (earlier),
    CASE WHEN len(earlier) = 28 THEN list_avg(earlier)::DOUBLE END AS baseline,
    CASE WHEN list_unique(earlier) > 1 THEN (total_payment_value - baseline) / list_stddev_samp(earlier) END AS z_score,
    coalesce(abs(z_score) > 3, false) AS alert
FROM days
