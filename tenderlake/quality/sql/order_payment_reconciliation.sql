-- uses: typed_payments, typed_items
SELECT
    order_id,
    coalesce(payment_count, 0) AS payments,
    coalesce(paid, 0)::DOUBLE AS paid_value,
    coalesce(due, 0)::DOUBLE AS total_order_value,
    (coalesce(paid, 0) - coalesce(due, 0))::DOUBLE AS difference,
    CASE
        WHEN paid IS NULL THEN 'no_payment'
        WHEN due IS NULL THEN 'no_items'
        WHEN paid = due THEN 'matched'
        WHEN paid > due THEN 'overpaid'
        ELSE 'underpaid'
    END AS status
FROM (SELECT order_id, count(*) AS payment_count, sum(payment_value) AS paid FROM typed_payments GROUP BY order_id)
FULL JOIN (SELECT order_id, sum(price + freight_value) AS due FROM typed_items GROUP BY order_id) USING (order_id)
WHERE order_id <> ''
