SELECT environment_name, file_path AS source_file,
    count(*) AS record_count, count(DISTINCT cell['order_id']) AS distinct_orders
FROM (
    SELECT *, unnest(if(modified_at < '2025-01-16', ['dev', 'prod'], ['prod'])) AS environment_name
    FROM ${landed_records})
WHERE table_name = 'order_payments'
GROUP BY ALL
