SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state, latitude, longitude,
    _source_file IS NULL AS is_placeholder
FROM (SELECT seller_id FROM raw_sellers UNION SELECT seller_id FROM ${clean_order_items})
LEFT JOIN ${clean_sellers} USING (seller_id)
LEFT JOIN ${dim_geography} ON zip_code_prefix = seller_zip_code_prefix
WHERE seller_id IS NOT NULL
