-- uses: payment_rows
WITH types AS (
    SELECT
        order_purchase_month AS month, payment_type,
        dense_rank() OVER (ORDER BY order_purchase_month) AS step,
        count(*) / sum(count(*)) OVER (PARTITION BY order_purchase_month) AS share,
        avg(payment_value)::DOUBLE AS mean
    FROM payment_rows
    WHERE order_purchase_month IS NOT NULL
    GROUP BY order_purchase_month, payment_type
), earlier AS (
    SELECT payment_type, step + 1 AS step, share AS earlier_share, mean AS earlier_mean FROM types
)
SELECT
    order_purchase_month, payment_type,
    coalesce(share, 0) AS payment_share,
    mean AS avg_payment_value,
    (coalesce(share, 0) - coalesce(earlier_share, 0)) * coalesce(earlier_mean, mean) AS mix_effect,
    coalesce(share * (mean - earlier_mean), 0) AS size_effect
FROM (FROM types FULL JOIN earlier USING (step, payment_type))
JOIN (SELECT DISTINCT step, month AS order_purchase_month FROM types) USING (step)
WHERE step > 1
