-- uses: typed_items
SELECT order_id, sum(price)::DOUBLE AS total_item_value, sum(freight_value)::DOUBLE AS total_freight_value
FROM typed_items
GROUP BY order_id
