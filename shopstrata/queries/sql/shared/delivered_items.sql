-- The cleaned items of delivered orders.
SELECT order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, customer_id,
    order_status, order_purchase_timestamp, order_delivered_carrier_date, order_delivered_customer_date,
    order_estimated_delivery_date
FROM ${clean_order_items} JOIN ${delivered_orders} USING (order_id)
