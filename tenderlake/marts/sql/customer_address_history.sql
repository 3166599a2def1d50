-- uses: customer_loads, payment_rows
SELECT
    versions.*,
    count(payment_value) AS payments,
    coalesce(sum(payment_value), 0)::DOUBLE AS total_payment_value
FROM (
    SELECT
        customer_id,
        (row_number() OVER timeline)::INTEGER AS version,
        record.*,
        load_date AS valid_from,
        lead(load_date) OVER timeline AS valid_to
    FROM (
        FROM customer_loads
        WHERE customer_id <> ''
        QUALIFY record IS DISTINCT FROM lag(record) OVER (PARTITION BY customer_id ORDER BY load_date)
    )
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY load_date)
) versions
LEFT JOIN payment_rows
    ON payment_rows.customer_id = versions.customer_id
    AND order_purchase_date >= if(version = 1, DATE '-infinity', valid_from)
    AND order_purchase_date < coalesce(valid_to, DATE 'infinity')
GROUP BY ALL
