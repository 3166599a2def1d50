-- uses: zip_revenue_map
WITH RECURSIVE zips AS (
    SELECT zip_prefix, round(lng * 1e6) AS x, round(lat * 1e6) AS y, total_payment_value::DECIMAL(38, 2) AS paid
    FROM zip_revenue_map
    WHERE lat IS NOT NULL AND high_value_customer_count > 0
), neighbours AS (
    SELECT a.zip_prefix AS near, b.zip_prefix AS far
    FROM zips a JOIN zips b ON abs(a.x - b.x) <= 50000 AND abs(a.y - b.y) <= 50000
), reached(zip_prefix, other) AS (
    SELECT zip_prefix, zip_prefix FROM zips
    UNION
    SELECT zip_prefix, far FROM reached JOIN neighbours ON other = near
)
SELECT
    zip_prefix, zone_id,
    count(*) OVER (PARTITION BY zone_id) AS zone_zips,
    (sum(paid) OVER (PARTITION BY zone_id))::DOUBLE AS zone_payment_value
FROM (SELECT zip_prefix, min(other) AS zone_id FROM reached GROUP BY 1) JOIN zips USING (zip_prefix)
