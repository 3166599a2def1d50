-- uses: payment_rows
SELECT payment_type, avg(payment_value)::DOUBLE AS avg_payment_value FROM payment_rows GROUP BY 1 ORDER BY 2 DESC, 1
