SELECT table_name, column_name,
    CASE
        WHEN count(value) = 0 THEN 'string'
        WHEN bool_and(regexp_full_match(value, '[+-]?\d+'))
            AND count(try_cast(value AS INT)) = count(value) THEN 'int'
        WHEN bool_and(regexp_full_match(value, '[+-]?\d+'))
            AND count(try_cast(value AS BIGINT)) = count(value) THEN 'bigint'
        WHEN bool_and(regexp_full_match(trim(value), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        WHEN bool_and(regexp_full_match(value, '\d{4}-\d\d-\d\d'))
            AND count(try_cast(value AS DATE)) = count(value) THEN 'date'
        WHEN bool_and(regexp_full_match(value, '\d{4}-\d\d-\d\d([ T]\d.*)?'))
            AND count(try_cast(value AS TIMESTAMP)) = count(value) THEN 'timestamp'
        WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
        ELSE 'string'
    END AS inferred_type,
    count(file_path) AS total_records
FROM ${landed_cells}
GROUP BY table_name, column_name
