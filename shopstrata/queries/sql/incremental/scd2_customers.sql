WITH loads AS (
    SELECT *, [customer_zip_code_prefix, customer_city, customer_state] AS address,
        _ingestion_timestamp::TIMESTAMP AS loaded
    FROM raw_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, _ingestion_timestamp
        ORDER BY customer_unique_id, customer_zip_code_prefix, customer_city, customer_state) = 1
), moves AS (
    FROM loads QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_id ORDER BY loaded)
)
SELECT customer_id, (row_number() OVER timeline)::INT AS version_number, customer_zip_code_prefix, customer_city,
    customer_state, loaded AS effective_start_date, lead(loaded) OVER timeline AS effective_end_date,
    effective_end_date IS NULL AS is_current
FROM moves
WINDOW timeline AS (PARTITION BY customer_id ORDER BY loaded)
