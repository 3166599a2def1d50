-- uses: geo_payment_summary
SELECT *, total_payment_value / nullif(total_customers, 0) AS revenue_per_customer
FROM geo_payment_summary
ORDER BY total_payment_value DESC, customer_state, customer_city
