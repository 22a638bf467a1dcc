-- The table, load and file of every bronze row.
SELECT 'orders' AS table_name, _ingestion_timestamp, _source_file FROM raw_orders
UNION ALL SELECT 'order_items', _ingestion_timestamp, _source_file FROM raw_order_items
UNION ALL SELECT 'order_payments', _ingestion_timestamp, _source_file FROM raw_order_payments
UNION ALL SELECT 'order_reviews', _ingestion_timestamp, _source_file FROM raw_order_reviews
UNION ALL SELECT 'customers', _ingestion_timestamp, _source_file FROM raw_customers
UNION ALL SELECT 'sellers', _ingestion_timestamp, _source_file FROM raw_sellers
UNION ALL SELECT 'products', _ingestion_timestamp, _source_file FROM raw_products
UNION ALL SELECT 'geolocation', _ingestion_timestamp, _source_file FROM raw_geolocation
UNION ALL SELECT 'category_translation', _ingestion_timestamp, _source_file FROM raw_category_translation
