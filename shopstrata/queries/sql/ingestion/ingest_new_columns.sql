SELECT cell['customer_id'] AS customer_id,
    cell['customer_unique_id'] AS customer_unique_id,
    cell['customer_zip_code_prefix'] AS customer_zip_code_prefix,
    cell['customer_city'] AS customer_city,
    cell['customer_state'] AS customer_state,
    cell['customer_channel'] AS customer_channel,
    file_path AS source_file,
    if(modified_at < '2025-01-16', 1, 2) AS run_number
FROM ${landed_records}
WHERE table_name = 'customers'
