-- uses: payment_rows
SELECT customer_unique_id, first(payment_type ORDER BY spent DESC, payment_type) AS preferred_payment_type
FROM (SELECT customer_unique_id, payment_type, sum(payment_value) AS spent FROM payment_rows GROUP BY ALL)
GROUP BY customer_unique_id
