-- uses: payment_rows
-- Each card order and whether it used installments: what the installment model learns from and is scored on.
SELECT
    order_id,
    total_order_value::DOUBLE AS total_order_value,
    max(payment_installments) >= 2 AS used_installments,
    order_purchase_date
FROM payment_rows
WHERE order_purchase_date IS NOT NULL AND payment_type = 'credit_card' AND total_order_value > 0
GROUP BY ALL
