SELECT file_path AS source_file, if(modified_at < '2025-01-16', 1, 2) AS run_number,
    count(*) AS record_count, count(DISTINCT cell['order_id']) AS distinct_orders
FROM ${landed_records}
WHERE table_name = 'order_items'
GROUP BY ALL
