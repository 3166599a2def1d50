-- uses: persons
WITH RECURSIVE exports AS (
    SELECT DISTINCT customer_id, customer_unique_id
    FROM raw_customers
    WHERE customer_id <> '' AND customer_unique_id <> ''
), reached(customer_unique_id, other) AS (
    SELECT customer_unique_id, customer_unique_id FROM exports
    UNION
    SELECT reached.customer_unique_id, far.customer_unique_id
    FROM reached
    JOIN exports near ON near.customer_unique_id = reached.other
    JOIN exports far ON far.customer_id = near.customer_id
)
SELECT
    customer_unique_id, group_id,
    count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(sum(spent) OVER (PARTITION BY group_id), 0)::DOUBLE AS group_payment_value
FROM (SELECT customer_unique_id, min(other) AS group_id FROM reached GROUP BY 1)
LEFT JOIN persons USING (customer_unique_id)
