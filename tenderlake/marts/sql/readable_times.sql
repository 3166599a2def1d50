-- Every exported text that has the form of a time, in UTC. An impossible date is null.
SELECT
    text,
    try_cast(part.local AS TIMESTAMP) - to_minutes(
        (coalesce(try_cast(part.hours AS INTEGER), 0) * 60 + coalesce(try_cast(part.minutes AS INTEGER), 0))
        * CASE part.sign WHEN '-' THEN -1 ELSE 1 END
    ) AS instant
FROM (
    SELECT
        text,
        regexp_extract(
            text,
            '^ *(\d{4}-\d\d-\d\d(?: *$|[ T](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?))'
            || '(?:Z|([+-])(\d\d)(?::?(\d\d))?)? *$',
            ['local', 'sign', 'hours', 'minutes']
        ) AS part
    FROM (SELECT DISTINCT unnest([order_purchase_timestamp, order_approved_at]) AS text FROM raw_orders)
)
WHERE part.local <> ''
