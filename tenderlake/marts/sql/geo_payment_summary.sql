-- uses: place_rows
SELECT * REPLACE (total_payment_value::DOUBLE AS total_payment_value) FROM place_rows
