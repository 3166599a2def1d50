-- uses: stored_mart_rows
SELECT
    table_name,
    count(value) AS row_count,
    count(*) FILTER (loaded) AS loaded_rows,
    coalesce(sum(value), 0)::DOUBLE AS total_payment_value,
    coalesce(sum(high_value), 0)::BIGINT AS high_value_count
FROM stored_mart_rows
GROUP BY table_name
