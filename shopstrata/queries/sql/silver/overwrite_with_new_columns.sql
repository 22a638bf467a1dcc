WITH bronze AS (
    FROM raw_customers
    UNION ALL BY NAME
    SELECT landed.*, modified_at AS _ingestion_timestamp
    FROM ${ingest_new_columns} landed JOIN landing_files ON file_path = source_file
)
SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, customer_channel
FROM bronze
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY _ingestion_timestamp DESC, customer_unique_id, customer_zip_code_prefix, customer_city,
        customer_state, customer_channel) = 1
