-- uses: payment_rows
SELECT
    combination,
    count(*) AS total_orders,
    sum(order_payments)::BIGINT AS payments,
    sum(paid)::DOUBLE AS total_payment_value,
    avg(paid)::DOUBLE AS avg_order_payment
FROM (
    SELECT
        array_to_string(list_sort(list(DISTINCT coalesce(nullif(payment_type, ''), 'unknown'))), '+') AS combination,
        count(*) AS order_payments,
        sum(payment_value) AS paid
    FROM payment_rows
    GROUP BY order_id
)
GROUP BY combination
