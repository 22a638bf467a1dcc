-- The zip prefixes that are split into zones.
SELECT zip_code_prefix, latitude, longitude, count(*) AS customer_count
FROM ${clean_customers}
JOIN ${dim_geography} ON zip_code_prefix = customer_zip_code_prefix
WHERE customer_id IS NOT NULL AND latitude IS NOT NULL
GROUP BY ALL
