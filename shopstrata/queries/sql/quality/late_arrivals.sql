WITH arrivals(table_name, order_id, arrived) AS (
    SELECT 'orders', order_id, min(_ingestion_timestamp) FROM raw_orders GROUP BY order_id
    UNION ALL
    SELECT 'order_items', order_id, min(_ingestion_timestamp) FROM raw_order_items GROUP BY order_id, order_item_id
    UNION ALL
    SELECT 'order_payments', order_id, min(_ingestion_timestamp)
    FROM raw_order_payments
    GROUP BY order_id, payment_sequential
    UNION ALL
    SELECT 'order_reviews', kept.order_id, min(sent._ingestion_timestamp)
    FROM ${clean_order_reviews} kept
    JOIN raw_order_reviews sent ON kept.review_id IS NOT DISTINCT FROM sent.review_id
    GROUP BY kept.review_id, kept.order_id
), lags AS (
    SELECT table_name, (arrived::DATE - order_purchase_timestamp::DATE)::INT AS lag_days,
        cume_dist() OVER (PARTITION BY table_name ORDER BY lag_days) AS arrived_share
    FROM arrivals JOIN ${clean_orders} USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT table_name, lag_days, count(*) AS record_count, arrived_share FROM lags GROUP BY ALL
