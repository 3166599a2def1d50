-- Of the rows that were loaded for an account on one day, the smallest.
SELECT
    coalesce(customer_id, '') AS customer_id,
    load_date,
    min({
        customer_unique_id: coalesce(customer_unique_id, ''),
        customer_city: coalesce(customer_city, ''),
        customer_state: coalesce(customer_state, '')
    }) AS record
FROM raw_customers
GROUP BY ALL
