WITH converted(table_name, column_name, target_type) AS (
    VALUES
        ('orders', 'order_purchase_timestamp', 'timestamp'),
        ('orders', 'order_approved_at', 'timestamp'),
        ('orders', 'order_delivered_carrier_date', 'timestamp'),
        ('orders', 'order_delivered_customer_date', 'timestamp'),
        ('orders', 'order_estimated_delivery_date', 'timestamp'),
        ('order_items', 'shipping_limit_date', 'timestamp'),
        ('order_items', 'price', 'double'),
        ('order_items', 'freight_value', 'double'),
        ('order_payments', 'payment_value', 'double'),
        ('order_reviews', 'review_creation_date', 'timestamp'),
        ('order_reviews', 'review_answer_timestamp', 'timestamp'),
        ('products', 'product_weight_g', 'double'),
        ('products', 'product_length_cm', 'double'),
        ('products', 'product_height_cm', 'double'),
        ('products', 'product_width_cm', 'double'),
        ('geolocation', 'geolocation_lat', 'double'),
        ('geolocation', 'geolocation_lng', 'double')
), unreadable AS (
    SELECT table_name, column_name, value
    FROM ${bronze_cells} JOIN converted USING (table_name, column_name)
    WHERE if(target_type = 'double', try_cast(value AS DOUBLE) IS NULL, try_cast(value AS TIMESTAMP) IS NULL)
)
SELECT table_name, column_name, target_type, count(value) AS unreadable_values, min(value) AS smallest_unreadable,
    if(sum(count(value)) OVER (PARTITION BY table_name) > 0, 'FAILED', 'SUCCESS') AS table_status
FROM converted LEFT JOIN unreadable USING (table_name, column_name)
GROUP BY table_name, column_name, target_type
