-- uses: readable_numbers
SELECT order_id, product_id, seller_id, coalesce(unit.amount, 0) AS price, coalesce(freight.amount, 0) AS freight_value
FROM raw_order_items
LEFT JOIN readable_numbers unit ON price = unit.text
LEFT JOIN readable_numbers freight ON freight_value = freight.text
