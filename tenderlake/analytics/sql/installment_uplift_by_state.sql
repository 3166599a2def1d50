-- uses: payment_rows
SELECT
    customer_state,
    count(single) AS single_payments,
    count(spread) AS installment_payments,
    avg(single)::DOUBLE AS single_avg,
    avg(spread)::DOUBLE AS installment_avg,
    100 * (installment_avg / single_avg - 1) AS uplift_pct,
    (installment_avg - single_avg)
        / nullif(sqrt(var_samp(single) / count(single) + var_samp(spread) / count(spread)), 0) AS t_statistic
FROM (
    SELECT
        customer_state,
        CASE WHEN payment_installments <= 1 THEN payment_value END AS single,
        CASE WHEN payment_installments > 1 THEN payment_value END AS spread
    FROM payment_rows
    WHERE payment_type = 'credit_card' AND payment_value > 0 AND customer_state <> ''
)
GROUP BY customer_state
