-- uses: payment_rows
SELECT
    payment_type, installment_group,
    count(DISTINCT order_id) AS total_orders,
    sum(payment_value)::DOUBLE AS total_payment_value,
    avg(payment_value)::DOUBLE AS avg_payment_value,
    sum(high_value_order_flag)::BIGINT AS high_value_order_count
FROM payment_rows
GROUP BY ALL
