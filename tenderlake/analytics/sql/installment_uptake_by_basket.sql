-- uses: payment_rows
SELECT
    basket_decile,
    min(basket)::DOUBLE AS min_basket,
    max(basket)::DOUBLE AS max_basket,
    count(*) AS card_orders,
    avg((installments > 1)::INTEGER) AS installment_rate,
    avg(installments) FILTER (installments > 1) AS avg_installments
FROM (
    SELECT
        total_order_value AS basket,
        max(payment_installments) AS installments,
        (1 + 10 * (rank() OVER (ORDER BY total_order_value) - 1) // count(*) OVER ())::INTEGER AS basket_decile
    FROM payment_rows
    WHERE payment_type = 'credit_card' AND total_order_value > 0
    GROUP BY order_id, total_order_value
)
GROUP BY basket_decile
