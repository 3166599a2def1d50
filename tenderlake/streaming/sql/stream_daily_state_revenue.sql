-- uses: payment_rows
SELECT
    order_purchase_date, customer_state,
    count(*) AS payments,
    sum(payment_value)::DOUBLE AS total_payment_value,
    count(*) FILTER (load_date > order_purchase_date + 7) AS late_payments
FROM payment_rows
WHERE order_purchase_date IS NOT NULL AND customer_state <> ''
GROUP BY ALL
