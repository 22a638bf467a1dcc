WITH early_orders AS (FROM raw_orders WHERE _ingestion_timestamp < '2024-12-29'),
    early_items AS (FROM raw_order_items WHERE _ingestion_timestamp < '2024-12-29'),
    early_products AS (FROM raw_products WHERE _ingestion_timestamp < '2024-12-29'),
    early_customers AS (FROM raw_customers WHERE _ingestion_timestamp < '2024-12-29'),
    first_version AS (
        WITH raw_orders AS (FROM early_orders), raw_order_items AS (FROM early_items),
            raw_products AS (FROM early_products), raw_customers AS (FROM early_customers)
        FROM ${mart_sales_performance}
    )
SELECT n.*, f.total_items_sold AS previous_items_sold
FROM ${mart_sales_performance} n
LEFT JOIN first_version f
    ON n.sale_date IS NOT DISTINCT FROM f.sale_date
    AND n.product_category_name IS NOT DISTINCT FROM f.product_category_name
    AND n.customer_state IS NOT DISTINCT FROM f.customer_state
