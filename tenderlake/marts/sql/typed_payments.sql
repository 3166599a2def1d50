-- uses: readable_numbers
SELECT
    coalesce(order_id, '') AS order_id,
    coalesce(sequential.whole, 0) AS payment_sequential,
    coalesce(payment_type, '') AS payment_type,
    coalesce(installments.whole, 0) AS payment_installments,
    coalesce(paid.amount, 0) AS payment_value,
    load_date
FROM raw_order_payments
LEFT JOIN readable_numbers sequential ON payment_sequential = sequential.text
LEFT JOIN readable_numbers installments ON payment_installments = installments.text
LEFT JOIN readable_numbers paid ON payment_value = paid.text
