FROM raw_order_payments
UNION ALL
SELECT cell['order_id'], cell['payment_sequential'], cell['payment_type'], cell['payment_installments'],
    cell['payment_value'], modified_at, file_path
FROM landed
WHERE table_name = 'order_payments'
