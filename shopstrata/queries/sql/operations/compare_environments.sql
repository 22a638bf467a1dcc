WITH early_orders AS (FROM raw_orders WHERE _ingestion_timestamp < '2024-12-01'),
    early_order_items AS (FROM raw_order_items WHERE _ingestion_timestamp < '2024-12-01'),
    early_order_payments AS (FROM raw_order_payments WHERE _ingestion_timestamp < '2024-12-01'),
    early_order_reviews AS (FROM raw_order_reviews WHERE _ingestion_timestamp < '2024-12-01'),
    early_customers AS (FROM raw_customers WHERE _ingestion_timestamp < '2024-12-01'),
    early_sellers AS (FROM raw_sellers WHERE _ingestion_timestamp < '2024-12-01'),
    early_products AS (FROM raw_products WHERE _ingestion_timestamp < '2024-12-01'),
    early_geolocation AS (FROM raw_geolocation WHERE _ingestion_timestamp < '2024-12-01'),
    early_category_translation AS (FROM raw_category_translation WHERE _ingestion_timestamp < '2024-12-01'),
prod AS (
    WITH raw_orders AS (FROM early_orders),
        raw_order_items AS (FROM early_order_items),
        raw_order_payments AS (FROM early_order_payments),
        raw_order_reviews AS (FROM early_order_reviews),
        raw_customers AS (FROM early_customers),
        raw_sellers AS (FROM early_sellers),
        raw_products AS (FROM early_products),
        raw_geolocation AS (FROM early_geolocation),
        raw_category_translation AS (FROM early_category_translation)
    FROM ${keyed_table_rows}
), cells AS (
    SELECT table_name, row_key, old, new, (coalesce(old, new) ->> '_real')::BOOLEAN AS is_real,
        unnest(json_keys(coalesce(old, new))) AS column_name
    FROM (
        SELECT table_name, regexp_replace(row_key, '-(0\.0)\b', '\1', 'g') || (content ->> '_real') AS row_key,
            content AS old
        FROM prod
    ) FULL JOIN (
        SELECT table_name, regexp_replace(row_key, '-(0\.0)\b', '\1', 'g') || (content ->> '_real') AS row_key,
            content AS new
        FROM ${keyed_table_rows}
    ) USING (table_name, row_key)
), judged AS (
    SELECT *, (old ->> column_name) AS a, (new ->> column_name) AS b, is_real AND old NOTNULL AND new NOTNULL AS matched,
        matched AND if(
            json_type(old, column_name) = 'DOUBLE' AND b NOTNULL,
            abs(try_cast(a AS DOUBLE) - try_cast(b AS DOUBLE))
                > 1e-9 * greatest(1, abs(try_cast(a AS DOUBLE)), abs(try_cast(b AS DOUBLE))),
            a IS DISTINCT FROM b
        ) AS differs
    FROM cells
    WHERE NOT starts_with(column_name, '_')
)
SELECT table_name, column_name, count(*) FILTER (new IS NULL) AS only_in_prod,
    count(*) FILTER (old IS NULL) AS only_in_test, count(*) FILTER (matched) AS matched_rows,
    count(*) FILTER (row_differs) AS changed_rows, count(*) FILTER (differs) AS changed_values
FROM (SELECT *, bool_or(differs) OVER (PARTITION BY table_name, row_key) AS row_differs FROM judged)
GROUP BY ALL
