SELECT *
FROM ${product_loads}
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY _ingestion_timestamp DESC) = 1
