SELECT order_id, order_item_id, product_id, seller_id, customer_id, order_status,
    order_purchase_timestamp::DATE AS sale_date, price, freight_value, price + freight_value AS line_total,
    coalesce(order_delivered_carrier_date > shipping_limit_date, false) AS shipped_late
FROM ${clean_order_items} JOIN ${clean_orders} USING (order_id)
