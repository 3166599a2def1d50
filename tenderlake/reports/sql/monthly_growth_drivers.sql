-- uses: monthly_payment_trend
SELECT
    *,
    total_payment_value / total_orders AS avg_order_payment,
    total_payment_value - lag(total_payment_value) OVER months AS value_change,
    total_orders - lag(total_orders) OVER months AS orders_change,
    total_payment_value / total_orders - lag(total_payment_value / total_orders) OVER months AS avg_change
FROM monthly_payment_trend
WHERE order_purchase_month <> 'unknown'
WINDOW months AS (ORDER BY order_purchase_month)
ORDER BY order_purchase_month
