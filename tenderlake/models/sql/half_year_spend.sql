-- uses: payment_rows
-- What each person who bought before July 2025 spent until then, in the half year before and in the half year after.
SELECT
    customer_unique_id,
    sum(if(order_purchase_month < '2025-07', payment_value, 0))::DOUBLE AS history_value,
    sum(if(order_purchase_month BETWEEN '2025-01' AND '2025-06', payment_value, 0))::DOUBLE AS recent_value,
    sum(if(order_purchase_month BETWEEN '2025-07' AND '2025-12', payment_value, 0))::DOUBLE AS actual_value
FROM payment_rows
WHERE customer_unique_id <> ''
GROUP BY customer_unique_id
HAVING min(order_purchase_month) < '2025-07'
