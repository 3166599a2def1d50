-- Every exported text that is a number, as a double, as an amount and as an integer. Out of range is null.
SELECT
    text,
    trim(text)::DOUBLE AS number,
    try_cast(trim(text) AS DECIMAL(18, 2))::DECIMAL(38, 2) AS amount,
    try_cast(trunc(trim(text)::DOUBLE) AS INTEGER) AS whole
FROM (
    SELECT unnest([payment_sequential, payment_installments, payment_value]) AS text FROM raw_order_payments
    UNION SELECT unnest([price, freight_value]) FROM raw_order_items
    UNION SELECT unnest([geolocation_lat, geolocation_lng]) FROM raw_geolocation
    UNION SELECT review_score FROM raw_order_reviews
)
WHERE regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
