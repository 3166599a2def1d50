-- uses: typed_items
SELECT typed_items.*, coalesce(english_name, local_name, 'unknown') AS category
FROM typed_items
LEFT JOIN (
    SELECT product_id, min(nullif(product_category_name, '')) AS local_name
    FROM raw_products WHERE product_id <> '' GROUP BY 1
) USING (product_id)
LEFT JOIN (
    SELECT product_category_name AS local_name, min(nullif(product_category_name_english, '')) AS english_name
    FROM raw_category_translation GROUP BY 1
) USING (local_name)
