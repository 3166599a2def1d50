-- uses: measured_values
SELECT
    measure,
    count(value) AS value_count,
    coalesce(min(cut), 0)::DOUBLE AS threshold,
    count(*) FILTER (value >= cut) AS high_value_count
FROM (VALUES ('payment'), ('customer')) measures(measure)
LEFT JOIN measured_values USING (measure)
LEFT JOIN (SELECT measure, value AS cut FROM measured_values WHERE place = threshold_place) USING (measure)
GROUP BY measure
