-- uses: typed_payments, payment_rows, persons, place_rows, payment_method_summary
SELECT coalesce(COLUMNS(*), 0)::DOUBLE
FROM (
    SELECT
        (SELECT sum(payment_value) FROM typed_payments) AS raw_value,
        (SELECT sum(payment_value) FROM typed_payments WHERE order_id = '') AS no_order_id_value,
        sum(payment_value) AS order_mart_value,
        (SELECT sum(total_payment_value::DECIMAL(38, 2)) FROM payment_method_summary) AS method_summary_value,
        sum(payment_value) FILTER (coalesce(customer_unique_id, '') = '') AS no_person_value,
        (SELECT sum(spent) FROM persons) AS customer_mart_value,
        sum(payment_value) FILTER (coalesce(customer_state, '') = '') AS no_state_value,
        sum(payment_value * (addresses - 1)) FILTER (customer_state <> '') AS overcount_value,
        (SELECT sum(total_payment_value) FROM place_rows) AS geo_summary_value
    FROM payment_rows LEFT JOIN persons USING (customer_unique_id)
)
