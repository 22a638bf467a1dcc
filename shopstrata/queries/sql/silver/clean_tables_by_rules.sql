WITH records AS (
    SELECT 'order_items' AS table_name, to_json(t) AS record FROM ${clean_order_items} t
    UNION ALL SELECT 'order_payments', to_json(t) FROM ${clean_order_payments} t
    UNION ALL SELECT 'order_reviews', to_json(t) FROM ${clean_order_reviews} t
    UNION ALL SELECT 'customers', to_json(t) FROM ${clean_customers} t
    UNION ALL SELECT 'geolocation', to_json(t) FROM ${clean_geolocation} t
    UNION ALL SELECT 'sellers', to_json(t) FROM ${clean_sellers} t
    UNION ALL SELECT 'category_translation', to_json(t) FROM ${clean_category_translation} t
), layout AS (
    SELECT table_name[5:] AS table_name, column_name, ordinal_position::INT AS column_position,
        CASE
            WHEN column_name IN ('shipping_limit_date', 'review_creation_date', 'review_answer_timestamp')
                THEN 'timestamp'
            WHEN column_name IN ('price', 'freight_value', 'payment_value', 'geolocation_lat', 'geolocation_lng')
                THEN 'double'
            ELSE 'string'
        END AS data_type
    FROM information_schema.columns
    WHERE starts_with(table_name, 'raw_') AND table_name NOT IN ('raw_orders', 'raw_products', 'raw_stock_receipts')
        AND NOT starts_with(column_name, '_')
), cells AS (
    SELECT layout.*, record, record ->> column_name AS cell
    FROM layout LEFT JOIN records USING (table_name)
)
SELECT table_name, column_name, column_position, data_type,
    count(record) AS row_count,
    count(record) - count(cell) AS null_count,
    if(data_type = 'double', count(DISTINCT try_cast(cell AS DOUBLE)), count(DISTINCT cell)) AS distinct_values
FROM cells
GROUP BY table_name, column_name, column_position, data_type
