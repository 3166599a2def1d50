-- uses: typed_items, clean_orders, clean_customers, persons, readable_numbers
SELECT
    seller_id,
    (SELECT min(nullif(seller_state, '')) FROM raw_sellers WHERE raw_sellers.seller_id = sales.seller_id)
        AS seller_state,
    count(*) AS total_orders,
    sum(sold)::DOUBLE AS total_item_value,
    sum(if(is_high_value, sold, 0))::DOUBLE AS high_value_item_value,
    count(rating) AS rated_orders,
    avg(rating) AS avg_rating
FROM (
    SELECT seller_id, order_id, sum(price) AS sold
    FROM typed_items
    WHERE seller_id <> '' AND order_id <> ''
    GROUP BY ALL
) sales
LEFT JOIN clean_orders USING (order_id)
LEFT JOIN clean_customers USING (customer_id)
LEFT JOIN persons USING (customer_unique_id)
LEFT JOIN (
    SELECT order_id, avg(whole) AS rating
    FROM raw_order_reviews JOIN readable_numbers ON review_score = text
    WHERE whole BETWEEN 1 AND 5
    GROUP BY order_id
) USING (order_id)
GROUP BY seller_id
