SELECT * REPLACE (_ingestion_timestamp::TIMESTAMP AS _ingestion_timestamp)
FROM raw_category_translation
QUALIFY row_number() OVER (
    PARTITION BY product_category_name
    ORDER BY _ingestion_timestamp DESC, product_category_name_english, _source_file) = 1
