-- The cleaned orders that are delivered, with the measures that several reports share.
SELECT *, order_purchase_timestamp::DATE AS sale_date,
    (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS delivery_days,
    coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS is_delayed
FROM ${clean_orders}
WHERE order_status = 'delivered'
