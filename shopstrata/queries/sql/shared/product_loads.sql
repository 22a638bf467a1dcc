-- What each load said about each product.
SELECT *
FROM ${typed_products}
QUALIFY row_number() OVER (
    PARTITION BY product_id, _ingestion_timestamp
    ORDER BY product_category_name, product_photos_qty, product_weight_g, product_length_cm, product_height_cm,
        product_width_cm, _source_file) = 1
