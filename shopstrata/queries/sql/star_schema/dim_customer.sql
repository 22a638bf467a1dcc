SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
    latitude, longitude, _source_file IS NULL AS is_placeholder
FROM (SELECT customer_id FROM raw_customers UNION SELECT customer_id FROM ${clean_orders})
LEFT JOIN ${clean_customers} USING (customer_id)
LEFT JOIN ${dim_geography} ON zip_code_prefix = customer_zip_code_prefix
WHERE customer_id IS NOT NULL
