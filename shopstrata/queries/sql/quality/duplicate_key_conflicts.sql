WITH records(table_name, key, record, loaded) AS (
    SELECT 'orders', [order_id], to_json(t), _ingestion_timestamp FROM ${typed_orders} t
    UNION ALL
    SELECT 'order_items', [order_id, order_item_id], to_json(t), _ingestion_timestamp FROM ${typed_order_items} t
    UNION ALL
    SELECT 'order_payments', [order_id, payment_sequential], to_json(t), _ingestion_timestamp
    FROM ${typed_order_payments} t
    UNION ALL
    SELECT 'order_reviews', [review_id], to_json(t), _ingestion_timestamp FROM ${typed_order_reviews} t
    UNION ALL
    SELECT 'customers', [customer_id], to_json(t), _ingestion_timestamp FROM raw_customers t
    UNION ALL
    SELECT 'sellers', [seller_id], to_json(t), _ingestion_timestamp FROM raw_sellers t
    UNION ALL
    SELECT 'products', [product_id], to_json(t), _ingestion_timestamp FROM ${typed_products} t
    UNION ALL
    SELECT 'geolocation', [geolocation_zip_code_prefix, geolocation_lat::VARCHAR, geolocation_lng::VARCHAR],
        to_json(t), _ingestion_timestamp
    FROM ${typed_geolocation} t
    UNION ALL
    SELECT 'category_translation', [product_category_name], to_json(t), _ingestion_timestamp
    FROM raw_category_translation t
), contents AS (
    SELECT table_name, key, loaded = max(loaded) OVER (PARTITION BY table_name, key) AS is_latest,
        json_merge_patch(record, '{"_ingestion_timestamp": null, "_source_file": null}') AS content
    FROM records
), keys AS (
    SELECT table_name, count(*) AS copies, count(DISTINCT content) AS variants,
        count(DISTINCT content) FILTER (is_latest) AS latest_variants
    FROM contents
    GROUP BY table_name, key
), tables AS (
    SELECT unnest(['orders', 'order_items', 'order_payments', 'order_reviews', 'customers', 'sellers', 'products',
        'geolocation', 'category_translation']) AS table_name
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS raw_rows, count(copies) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (variants > 1) AS conflicting_keys,
    count(*) FILTER (latest_variants > 1) AS tied_keys, coalesce(max(copies), 0) AS most_rows_per_key
FROM tables LEFT JOIN keys USING (table_name)
GROUP BY ALL
