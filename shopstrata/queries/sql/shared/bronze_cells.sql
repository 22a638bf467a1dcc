-- One row per bronze row and data column.
WITH records AS (
    SELECT 'orders' AS table_name, to_json(t) AS record FROM raw_orders t
    UNION ALL SELECT 'order_items', to_json(t) FROM raw_order_items t
    UNION ALL SELECT 'order_payments', to_json(t) FROM raw_order_payments t
    UNION ALL SELECT 'order_reviews', to_json(t) FROM raw_order_reviews t
    UNION ALL SELECT 'customers', to_json(t) FROM raw_customers t
    UNION ALL SELECT 'sellers', to_json(t) FROM raw_sellers t
    UNION ALL SELECT 'products', to_json(t) FROM raw_products t
    UNION ALL SELECT 'geolocation', to_json(t) FROM raw_geolocation t
    UNION ALL SELECT 'category_translation', to_json(t) FROM raw_category_translation t
)
SELECT table_name, column_name, record ->> column_name AS value
FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM records)
WHERE NOT starts_with(column_name, '_')
