SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_delivered_carrier_date,
    order_delivered_customer_date, order_estimated_delivery_date, customer_state
FROM ${delivered_orders} JOIN ${clean_customers} USING (customer_id)
