SELECT * REPLACE (_ingestion_timestamp::TIMESTAMP AS _ingestion_timestamp)
FROM raw_sellers
QUALIFY row_number() OVER (
    PARTITION BY seller_id
    ORDER BY _ingestion_timestamp DESC, seller_zip_code_prefix, seller_city, seller_state, _source_file) = 1
