-- The rows of every table once all landed files are loaded, and how many of a bronze table's came from those files.
WITH landed AS ${landed_records},
    all_orders AS ${grown_orders},
    all_order_items AS ${grown_order_items},
    all_order_payments AS ${grown_order_payments},
    all_order_reviews AS ${grown_order_reviews},
    all_customers AS ${grown_customers},
    all_sellers AS ${grown_sellers},
    all_products AS ${grown_products},
    all_geolocation AS ${grown_geolocation},
    all_category_translation AS ${grown_category_translation},
sizes(layer_name, table_name, table_rows) AS (
    WITH raw_orders AS (FROM all_orders),
        raw_order_items AS (FROM all_order_items),
        raw_order_payments AS (FROM all_order_payments),
        raw_order_reviews AS (FROM all_order_reviews),
        raw_customers AS (FROM all_customers),
        raw_sellers AS (FROM all_sellers),
        raw_products AS (FROM all_products),
        raw_geolocation AS (FROM all_geolocation),
        raw_category_translation AS (FROM all_category_translation)
    SELECT 'bronze', 'orders', count(*) FROM raw_orders
    UNION ALL SELECT 'bronze', 'order_items', count(*) FROM raw_order_items
    UNION ALL SELECT 'bronze', 'order_payments', count(*) FROM raw_order_payments
    UNION ALL SELECT 'bronze', 'order_reviews', count(*) FROM raw_order_reviews
    UNION ALL SELECT 'bronze', 'customers', count(*) FROM raw_customers
    UNION ALL SELECT 'bronze', 'sellers', count(*) FROM raw_sellers
    UNION ALL SELECT 'bronze', 'products', count(*) FROM raw_products
    UNION ALL SELECT 'bronze', 'geolocation', count(*) FROM raw_geolocation
    UNION ALL SELECT 'bronze', 'category_translation', count(*) FROM raw_category_translation
    UNION ALL SELECT 'silver', 'orders', count(*) FROM ${clean_orders}
    UNION ALL SELECT 'silver', 'order_items', count(*) FROM ${clean_order_items}
    UNION ALL SELECT 'silver', 'order_payments', count(*) FROM ${clean_order_payments}
    UNION ALL SELECT 'silver', 'order_reviews', count(*) FROM ${clean_order_reviews}
    UNION ALL SELECT 'silver', 'customers', count(*) FROM ${clean_customers}
    UNION ALL SELECT 'silver', 'sellers', count(*) FROM ${clean_sellers}
    UNION ALL SELECT 'silver', 'products', count(*) FROM ${clean_products}
    UNION ALL SELECT 'silver', 'geolocation', count(*) FROM ${clean_geolocation}
    UNION ALL SELECT 'silver', 'category_translation', count(*) FROM ${clean_category_translation}
    UNION ALL SELECT 'gold', 'mart_sales_performance', count(*) FROM ${mart_sales_performance}
    UNION ALL SELECT 'gold', 'mart_logistics_performance', count(*) FROM ${mart_logistics_performance}
    UNION ALL SELECT 'gold', 'mart_payment_behavior', count(*) FROM ${mart_payment_behavior}
    UNION ALL SELECT 'gold', 'mart_customer_satisfaction', count(*) FROM ${mart_customer_satisfaction}
    UNION ALL SELECT 'gold', 'mart_seller_performance', count(*) FROM ${mart_seller_performance}
), loads AS (
    SELECT 'bronze' AS layer_name, table_name,
        EXISTS (FROM landing_files WHERE starts_with(file_path, replace(file_pattern, '*.csv', '/'))) AS has_files,
        (SELECT count(*) FROM landed WHERE landed.table_name = config.table_name) AS landed_rows
    FROM ingestion_config config
)
SELECT layer_name, table_name, if(NOT has_files, 'FAILED', 'SUCCESS') AS status,
    coalesce(table_rows, landed_rows) AS table_rows, landed_rows
FROM sizes FULL JOIN loads USING (layer_name, table_name)
