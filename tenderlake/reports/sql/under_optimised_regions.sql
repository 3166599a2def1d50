-- uses: geo_payment_summary, payment_rows
SELECT *
FROM geo_payment_summary
WHERE total_customers >= (SELECT quantile_disc(total_customers, 0.8) FROM geo_payment_summary)
  AND avg_payment_value < (SELECT sum(payment_value * 100)::DOUBLE / (count(*) * 100) FROM payment_rows)
ORDER BY total_customers DESC, customer_state, customer_city
