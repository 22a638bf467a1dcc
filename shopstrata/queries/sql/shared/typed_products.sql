-- Every bronze product with the default category and typed measures.
SELECT * REPLACE (
    coalesce(product_category_name, 'Unknown') AS product_category_name,
    try_cast(product_weight_g AS DOUBLE) AS product_weight_g,
    try_cast(product_length_cm AS DOUBLE) AS product_length_cm,
    try_cast(product_height_cm AS DOUBLE) AS product_height_cm,
    try_cast(product_width_cm AS DOUBLE) AS product_width_cm,
    _ingestion_timestamp::TIMESTAMP AS _ingestion_timestamp)
FROM raw_products
