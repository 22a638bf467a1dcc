SELECT product_id, product_category_name, product_category_name_english, product_weight_g,
    product_length_cm * product_height_cm * product_width_cm AS product_volume_cm3,
    p._source_file IS NULL AS is_placeholder
FROM (SELECT product_id FROM raw_products UNION SELECT product_id FROM ${clean_order_items})
LEFT JOIN ${clean_products} p USING (product_id)
LEFT JOIN ${clean_category_translation} USING (product_category_name)
WHERE product_id IS NOT NULL
