-- uses: person_months
WITH running AS (
    SELECT customer_unique_id, through, sum(paid) AS spent
    FROM person_months JOIN (SELECT DISTINCT month AS through FROM person_months) ON month <= through
    GROUP BY ALL
), segments AS (
    SELECT
        *,
        quantile_disc(spent, 0.8) OVER (PARTITION BY through) AS cut,
        if(spent >= cut, 'High Value', 'Regular') AS to_segment
    FROM running
)
SELECT
    strftime(through, '%Y-%m') AS order_purchase_month, from_segment, to_segment,
    count(*) AS total_customers,
    min(cut)::DOUBLE AS threshold
FROM (
    SELECT *, lag(to_segment, 1, 'New') OVER (PARTITION BY customer_unique_id ORDER BY through) AS from_segment
    FROM segments
)
GROUP BY 1, 2, 3
