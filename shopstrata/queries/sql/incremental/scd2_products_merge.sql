WITH changes AS (
    SELECT product_id, _ingestion_timestamp AS loaded,
        struct_pack(product_category_name, product_weight_g, product_length_cm, product_height_cm, product_width_cm)
            AS tracked
    FROM ${product_loads}
    WHERE product_id IS NOT NULL
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY product_id ORDER BY loaded)
)
SELECT product_id, tracked.*, loaded AS effective_start_date,
    lead(loaded) OVER (PARTITION BY product_id ORDER BY loaded) AS effective_end_date,
    effective_end_date IS NULL AS is_current
FROM changes
