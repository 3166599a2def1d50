-- uses: typed_payments
SELECT * REPLACE (payment_value::DOUBLE AS payment_value)
FROM typed_payments payment
WHERE order_id <> '' AND NOT EXISTS (
    FROM raw_orders
    WHERE raw_orders.order_id = payment.order_id AND abs(raw_orders.load_date - payment.load_date) <= 7
)
