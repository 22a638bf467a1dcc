WITH results(table_name, rule_name, checked_rows, failed_rows) AS (
    SELECT 'orders', 'id_present', count(*), count(*) - count(order_id) FROM ${clean_orders}
    UNION ALL
    SELECT 'orders', 'purchase_present', count(*), count(*) - count(order_purchase_timestamp) FROM ${clean_orders}
    UNION ALL
    SELECT 'orders', 'delivery_present', count(*),
        count(*) FILTER (order_status = 'delivered' AND order_delivered_customer_date IS NULL)
    FROM ${clean_orders}
    UNION ALL
    SELECT 'orders', 'delivery_after_purchase', count(*),
        count(*) FILTER (order_delivered_customer_date < order_purchase_timestamp)
    FROM ${clean_orders}
    UNION ALL
    SELECT 'order_items', 'price_valid', count(*), count(*) - count(*) FILTER (price >= 0)
    FROM ${clean_order_items}
    UNION ALL
    SELECT 'order_items', 'freight_valid', count(*), count(*) - count(*) FILTER (freight_value >= 0)
    FROM ${clean_order_items}
    UNION ALL
    SELECT 'order_payments', 'value_valid', count(*), count(*) - count(*) FILTER (payment_value >= 0)
    FROM ${clean_order_payments}
    UNION ALL
    SELECT 'order_reviews', 'score_valid', count(*),
        count(*) - count(*) FILTER (try_cast(review_score AS DOUBLE) IN (1, 2, 3, 4, 5))
    FROM ${clean_order_reviews}
    UNION ALL
    SELECT 'geolocation', 'point_valid', count(*),
        count(*) - count(*) FILTER (geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180)
    FROM ${clean_geolocation}
)
SELECT *, failed_rows * 100 <= checked_rows AS accepted FROM results
