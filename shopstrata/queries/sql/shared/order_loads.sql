-- What each load said about each order.
SELECT *
FROM ${typed_orders}
QUALIFY row_number() OVER (
    PARTITION BY order_id, _ingestion_timestamp
    ORDER BY customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
        order_delivered_customer_date, order_estimated_delivery_date, _source_file) = 1
