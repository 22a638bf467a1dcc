WITH trimmed AS (
    SELECT *, nullif(trim(customer_zip_code_prefix, E' \t\r\n'), '') AS zip,
        nullif(trim(customer_city, E' \t\r\n'), '') AS city, nullif(trim(customer_state, E' \t\r\n'), '') AS state
    FROM ${clean_customers}
), standard AS (
    SELECT * REPLACE (
        if(regexp_full_match(zip, '\d{1,4}'), lpad(zip, 5, '0'), zip) AS zip,
        regexp_replace(lower(strip_accents(city)), '[ \t\r\n]+', ' ', 'g') AS city,
        upper(state) AS state)
    FROM trimmed
)
SELECT customer_id, zip AS customer_zip_code_prefix, city AS customer_city, state AS customer_state,
    [zip, city, state] IS DISTINCT FROM [customer_zip_code_prefix, customer_city, customer_state] AS was_changed
FROM standard
