-- uses: payment_rows, persons, readable_numbers
WITH account_zips AS (
    SELECT customer_id, min(lpad(trim(customer_zip_code_prefix), 5, '0')) AS zip_prefix
    FROM raw_customers
    WHERE customer_id <> '' AND regexp_full_match(customer_zip_code_prefix, ' *[0-9]{1,5} *')
    GROUP BY customer_id
), points AS (
    SELECT DISTINCT lpad(trim(geolocation_zip_code_prefix), 5, '0') AS zip_prefix, north.number AS y, east.number AS x
    FROM raw_geolocation
    JOIN readable_numbers north ON geolocation_lat = north.text
    JOIN readable_numbers east ON geolocation_lng = east.text
    WHERE regexp_full_match(geolocation_zip_code_prefix, ' *[0-9]{1,5} *')
), positions AS (
    SELECT zip_prefix, quantile_disc(y, 0.5) AS lat, quantile_disc(x, 0.5) AS lng
    FROM points
    WHERE abs(y) <= 90 AND abs(x) <= 180 AND (x <> 0 OR y <> 0)
    GROUP BY zip_prefix
)
SELECT
    zip_prefix, lat, lng,
    count(DISTINCT nullif(customer_unique_id, '')) AS total_customers,
    count(DISTINCT customer_unique_id) FILTER (is_high_value) AS high_value_customer_count,
    sum(payment_value)::DOUBLE AS total_payment_value
FROM payment_rows
JOIN account_zips USING (customer_id)
LEFT JOIN persons USING (customer_unique_id)
LEFT JOIN positions USING (zip_prefix)
GROUP BY zip_prefix, lat, lng
