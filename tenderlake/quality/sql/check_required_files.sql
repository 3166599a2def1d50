SELECT
    drop_id,
    list_has_all(names, required) AS accepted,
    coalesce(array_to_string([name FOR name IN required IF name NOT IN names], ', '), '') AS missing_required,
    coalesce(array_to_string([name FOR name IN optional IF name NOT IN names], ', '), '') AS skipped_optional,
    len([name FOR name IN names IF name NOT IN list_concat(required, optional)]) AS ignored_files
FROM (
    SELECT
        drop_id,
        list(file_name) AS names,
        ['customers.csv', 'orders.csv', 'order_payments.csv', 'order_items.csv', 'geolocation.csv'] AS required,
        ['category_translation.csv', 'closed_deals.csv', 'mql.csv', 'order_reviews.csv', 'products.csv', 'sellers.csv']
            AS optional
    FROM csv_drops
    GROUP BY drop_id
)
