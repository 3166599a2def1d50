-- uses: payment_rows
SELECT
    customer_state, payment_type,
    count(DISTINCT order_id) AS total_orders,
    count(DISTINCT order_id) FILTER (lost) AS lost_orders,
    sum(payment_value)::DOUBLE AS total_payment_value,
    sum(if(lost, payment_value, 0))::DOUBLE AS lost_value,
    lost_value / total_payment_value AS lost_share
FROM (SELECT *, lower(trim(order_status, ' ')) IN ('canceled', 'unavailable') AS lost FROM payment_rows)
WHERE customer_state <> '' AND payment_value > 0
GROUP BY customer_state, payment_type
