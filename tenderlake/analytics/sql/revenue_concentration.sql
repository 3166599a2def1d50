-- uses: persons
SELECT
    top_percent,
    count(*) AS total_customers,
    sum(spent)::DOUBLE AS total_payment_value,
    min(spent)::DOUBLE AS min_total,
    (sum(sum(spent)) OVER (ORDER BY top_percent))::DOUBLE / nullif(sum(sum(spent)) OVER (), 0) AS cumulative_share
FROM (
    SELECT
        spent,
        (1 + 100 * (row_number() OVER (ORDER BY spent DESC, customer_unique_id) - 1) // count(*) OVER ())::INTEGER
            AS top_percent
    FROM persons
)
GROUP BY top_percent
