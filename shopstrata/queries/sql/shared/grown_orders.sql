FROM raw_orders
UNION ALL
SELECT cell['order_id'], cell['customer_id'], cell['order_status'], cell['order_purchase_timestamp'],
    cell['order_approved_at'], cell['order_delivered_carrier_date'],
    cell['order_delivered_customer_date'], cell['order_estimated_delivery_date'], modified_at, file_path
FROM landed
WHERE table_name = 'orders'
