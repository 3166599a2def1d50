-- uses: payment_rows
-- strip_accents drops marks of every kind and lower knows no final sigma, so this holds for Latin script only.
WITH located AS (
    SELECT *, [trim(strip_accents(lower(name)), ' ') FOR name IN [customer_state, customer_city]] AS city
    FROM payment_rows
    WHERE customer_state <> '' AND customer_city <> ''
)
SELECT
    customer_state, customer_city,
    first(customer_state) OVER most_used AS standard_state,
    first(customer_city) OVER most_used AS standard_city,
    count(*) OVER (PARTITION BY city) AS spellings,
    city_customers, city_payment_value
FROM (SELECT city, customer_state, customer_city, count(DISTINCT order_id) AS orders FROM located GROUP BY ALL)
JOIN (
    SELECT
        city,
        count(DISTINCT nullif(customer_unique_id, '')) AS city_customers,
        sum(payment_value)::DOUBLE AS city_payment_value
    FROM located
    GROUP BY city
) USING (city)
WINDOW most_used AS (PARTITION BY city ORDER BY orders DESC, customer_state, customer_city)
