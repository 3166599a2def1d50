-- uses: payment_method_summary
SELECT installment_group, avg(avg_payment_value) AS avg_payment_value
FROM payment_method_summary
GROUP BY 1
ORDER BY 2 DESC, 1
