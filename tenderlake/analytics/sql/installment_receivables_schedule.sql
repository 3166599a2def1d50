-- uses: payment_rows
SELECT
    order_purchase_month,
    strftime(date_trunc('month', order_purchase_date) + to_months(k::INTEGER), '%Y-%m') AS due_month,
    count(*) AS installments_due,
    sum(cents // n + if(k = 1, cents % n, 0))::DOUBLE / 100 AS amount_due
FROM (
    SELECT *, unnest(range(1, n + 1)) AS k
    FROM (
        SELECT
            order_purchase_month, order_purchase_date,
            (payment_value * 100)::HUGEINT AS cents,
            if(payment_installments BETWEEN 1 AND 120, payment_installments, 1) AS n
        FROM payment_rows
        WHERE order_purchase_date IS NOT NULL AND payment_type = 'credit_card' AND payment_value > 0
    )
)
GROUP BY 1, 2
