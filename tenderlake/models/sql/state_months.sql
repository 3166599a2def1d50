-- uses: payment_rows
-- Each state's value in every numbered month t of the whole history, 0 where it has no sales.
WITH sales AS (
    SELECT
        customer_state,
        year(order_purchase_date) * 12 + month(order_purchase_date) - 1 AS t,
        sum(payment_value) AS value
    FROM payment_rows
    WHERE customer_state <> '' AND order_purchase_date IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT customer_state, unnest((SELECT generate_series(min(t), max(t)) FROM sales)) AS t FROM sales GROUP BY 1
)
SELECT customer_state, t, coalesce(value, 0) AS paid, value IS NOT NULL AS has_sales
FROM calendar LEFT JOIN sales USING (customer_state, t)
