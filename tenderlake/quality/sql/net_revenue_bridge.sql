-- uses: payment_rows
SELECT
    coalesce(order_purchase_month, 'unknown') AS order_purchase_month,
    sum(payment_value)::DOUBLE AS booked_value,
    sum(if(kind = 'repeated', payment_value, 0))::DOUBLE AS repeated_value,
    sum(if(kind = 'lost', payment_value, 0))::DOUBLE AS lost_value,
    sum(if(kind = 'charged', payment_value, 0))::DOUBLE AS charged_value,
    sum(if(kind = 'refunded', -payment_value, 0))::DOUBLE AS refunded_value,
    sum(if(kind IN ('charged', 'refunded'), payment_value, 0))::DOUBLE AS net_value
FROM (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY order_id, payment_sequential, payment_type, payment_installments, payment_value
        ) AS copy_number,
        CASE
            WHEN copy_number > 1 THEN 'repeated'
            WHEN lower(trim(order_status)) IN ('canceled', 'unavailable') THEN 'lost'
            WHEN payment_value < 0 THEN 'refunded'
            ELSE 'charged'
        END AS kind
    FROM payment_rows
)
GROUP BY 1
