-- uses: payment_rows
SELECT
    order_purchase_month,
    sum(if(late, 0, payment_value))::DOUBLE AS value_at_close,
    count(*) FILTER (late) AS late_payments,
    sum(if(late, payment_value, 0))::DOUBLE AS late_value,
    sum(payment_value)::DOUBLE AS final_value,
    100 * late_value / nullif(value_at_close, 0) AS restated_pct
FROM (SELECT *, load_date > last_day(order_purchase_date) + 3 AS late FROM payment_rows)
WHERE order_purchase_month IS NOT NULL
GROUP BY order_purchase_month
