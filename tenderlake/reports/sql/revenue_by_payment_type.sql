-- uses: payment_rows
SELECT payment_type, sum(payment_value)::DOUBLE AS total_payment_value FROM payment_rows GROUP BY 1 ORDER BY 2 DESC, 1
