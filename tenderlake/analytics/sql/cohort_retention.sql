-- uses: person_months
WITH cohorts AS (
    SELECT customer_unique_id, min(month) AS cohort, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM person_months
    GROUP BY customer_unique_id
)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, month)::INTEGER AS months_since,
    cohort_size,
    count(*) AS active_customers,
    count(*) / cohort_size AS retention_rate,
    sum(paid)::DOUBLE AS total_payment_value,
    (sum(sum(paid)) OVER (PARTITION BY cohort ORDER BY month))::DOUBLE / cohort_size AS cumulative_value_per_customer
FROM person_months JOIN cohorts USING (customer_unique_id)
GROUP BY cohort, month, cohort_size
