-- uses: person_months
SELECT
    customer_unique_id,
    (max(max(last_day)) OVER () - max(last_day))::INTEGER AS recency_days,
    sum(orders)::BIGINT AS total_orders,
    sum(paid)::DOUBLE AS total_payment_value,
    (1 + 5 * (rank() OVER (ORDER BY max(last_day)) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY sum(orders)) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY sum(paid)) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM person_months
GROUP BY customer_unique_id
