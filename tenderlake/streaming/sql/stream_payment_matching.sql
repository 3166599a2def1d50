-- uses: typed_payments, typed_orders, customer_loads
-- A match can only begin on the payment's own day, or on one that brings its order or one of that order's accounts.
WITH arrivals AS (SELECT DISTINCT order_id, load_date FROM typed_payments WHERE order_id <> ''),
attempts AS (
    SELECT DISTINCT arrivals.*, greatest(arrivals.load_date, exported.load_date, account.load_date) AS day
    FROM arrivals
    JOIN typed_orders exported USING (order_id)
    JOIN customer_loads account USING (customer_id)
),
with_order AS (
    SELECT attempts.*, customer_id, order_purchase_timestamp::DATE AS order_purchase_date
    FROM attempts JOIN typed_orders exported ON exported.order_id = attempts.order_id AND exported.load_date <= day
    QUALIFY row_number() OVER (
        PARTITION BY attempts.order_id, attempts.load_date, day
        ORDER BY customer_id, order_status, order_purchase_timestamp NULLS LAST
    ) = 1
),
releases AS (
    SELECT
        order_id, with_order.load_date, day AS released_date,
        record.customer_unique_id, record.customer_state, order_purchase_date
    FROM with_order
    JOIN customer_loads account ON account.customer_id = with_order.customer_id AND account.load_date <= day
    QUALIFY row_number() OVER (PARTITION BY order_id, with_order.load_date ORDER BY day, record) = 1
)
SELECT * REPLACE (payment_value::DOUBLE AS payment_value)
FROM typed_payments LEFT JOIN releases USING (order_id, load_date)
WHERE order_id <> ''
