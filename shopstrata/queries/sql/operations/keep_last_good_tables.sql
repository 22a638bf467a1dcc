WITH early_orders AS (FROM raw_orders WHERE _ingestion_timestamp < '2024-12-01'),
    early_order_items AS (FROM raw_order_items WHERE _ingestion_timestamp < '2024-12-01'),
    early_products AS (FROM raw_products WHERE _ingestion_timestamp < '2024-12-01'),
    early_customers AS (FROM raw_customers WHERE _ingestion_timestamp < '2024-12-01')
SELECT run_number::INTEGER AS run_number, sale_date, count(is_order) AS order_rows,
    count(*) - count(is_order) AS mart_rows, sum(items)::BIGINT AS total_items_sold, sum(revenue) AS total_revenue
FROM (
    FROM (
        WITH raw_orders AS (FROM early_orders),
            raw_order_items AS (FROM early_order_items),
            raw_products AS (FROM early_products),
            raw_customers AS (FROM early_customers)
        SELECT unnest([1, 2]), order_purchase_timestamp::DATE, true, NULL, NULL FROM ${clean_orders}
        UNION ALL
        SELECT unnest([1, 2, 3]), sale_date, NULL, total_items_sold, total_revenue FROM ${mart_sales_performance}
    )
    UNION ALL
    SELECT unnest([3, 4]), order_purchase_timestamp::DATE, true, NULL, NULL FROM ${clean_orders}
    UNION ALL
    SELECT 4, sale_date, NULL, total_items_sold, total_revenue FROM ${mart_sales_performance}
) AS seen(run_number, sale_date, is_order, items, revenue)
GROUP BY ALL
