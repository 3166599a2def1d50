-- uses: customer_rows
SELECT * REPLACE (total_payment_value::DOUBLE AS total_payment_value) FROM customer_rows
