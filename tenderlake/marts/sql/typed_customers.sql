SELECT
    coalesce(customer_id, '') AS customer_id,
    coalesce(customer_unique_id, '') AS customer_unique_id,
    coalesce(customer_city, '') AS customer_city,
    coalesce(customer_state, '') AS customer_state
FROM raw_customers
