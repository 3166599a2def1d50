-- uses: typed_payments
SELECT * EXCLUDE (load_date) REPLACE (payment_value::DOUBLE AS payment_value) FROM typed_payments
