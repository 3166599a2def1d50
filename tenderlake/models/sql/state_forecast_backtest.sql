-- uses: state_months
WITH lines AS (
    SELECT
        customer_state,
        if(count(*) > 1, regr_slope(paid, t), 0) AS slope,
        avg(paid)::DOUBLE AS mean_paid,
        avg(t) AS mean_t,
        max(t) AS last_t,
        arg_max(paid, t) AS last_paid
    FROM state_months
    WHERE t <= (SELECT max(t) - 3 FROM state_months)
    GROUP BY customer_state
    HAVING bool_or(has_sales)
)
SELECT
    customer_state,
    sum(paid)::DOUBLE AS actual_value,
    sum(forecast) AS forecast_value,
    sum(abs(forecast - paid)) AS trend_error,
    sum(abs(last_paid - paid))::DOUBLE AS flat_error
FROM (
    SELECT *, greatest(mean_paid + slope * (t - mean_t), 0) AS forecast
    FROM lines JOIN state_months USING (customer_state)
    WHERE t > last_t
)
GROUP BY customer_state
