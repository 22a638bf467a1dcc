-- Every bronze order with typed times.
SELECT * REPLACE (
    try_cast(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
    try_cast(order_approved_at AS TIMESTAMP) AS order_approved_at,
    try_cast(order_delivered_carrier_date AS TIMESTAMP) AS order_delivered_carrier_date,
    try_cast(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
    try_cast(order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date,
    _ingestion_timestamp::TIMESTAMP AS _ingestion_timestamp)
FROM raw_orders
