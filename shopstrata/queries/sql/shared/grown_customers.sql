FROM raw_customers
UNION ALL
SELECT cell['customer_id'], cell['customer_unique_id'], cell['customer_zip_code_prefix'],
    cell['customer_city'], cell['customer_state'], modified_at, file_path
FROM landed
WHERE table_name = 'customers'
