SELECT review_id, order_id, review_score, customer_id, order_status, order_purchase_timestamp,
    order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, customer_state
FROM ${clean_order_reviews} JOIN ${clean_orders} USING (order_id) JOIN ${clean_customers} USING (customer_id)
