SELECT * REPLACE (_ingestion_timestamp::TIMESTAMP AS _ingestion_timestamp)
FROM raw_customers
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY _ingestion_timestamp DESC, customer_unique_id, customer_zip_code_prefix, customer_city,
        customer_state, _source_file) = 1
