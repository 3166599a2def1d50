-- uses: customer_value_mart
SELECT
    customer_state, customer_city, count(*) AS total_customers,
    count(*) FILTER (customer_value_segment = 'High Value') AS high_value_customers,
    sum(cents) / (count(*) * 100) AS revenue_per_customer,
    CASE WHEN sum(cents) > 0 THEN max(cents) / sum(cents) END AS largest_buyer_share,
    (high_value_customers + 10 * sum(high_value_customers) OVER () / sum(total_customers) OVER ())
        / (total_customers + 10) AS premium_score
FROM (SELECT *, round(total_payment_value * 100)::HUGEINT AS cents FROM customer_value_mart)
WHERE customer_state <> ''
GROUP BY customer_state, customer_city
