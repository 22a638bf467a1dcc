SELECT order_id, payment_sequential, payment_type, payment_installments, payment_value, order_purchase_timestamp
FROM ${clean_order_payments} JOIN ${clean_orders} USING (order_id)
