-- uses: state_months
WITH lines AS (
    SELECT
        customer_state,
        if(count(*) > 1, regr_slope(paid, t), 0) AS slope,
        avg(paid)::DOUBLE AS mean_paid,
        avg(t) AS mean_t,
        unnest(generate_series(max(t) + 1, max(t) + 3)) AS ahead
    FROM state_months
    GROUP BY customer_state
)
SELECT
    customer_state,
    printf('%04d-%02d', ahead // 12, ahead % 12 + 1) AS forecast_month,
    slope AS monthly_slope,
    greatest(mean_paid + slope * (ahead - mean_t), 0) AS forecast_value
FROM lines
