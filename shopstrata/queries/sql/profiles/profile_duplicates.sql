WITH records AS (
    SELECT table_name,
        list(
            CASE
                WHEN inferred_type IN ('int', 'bigint') THEN try_cast(value AS BIGINT)::VARCHAR
                WHEN inferred_type = 'double' THEN try_cast(value AS DOUBLE)::VARCHAR
                WHEN inferred_type = 'timestamp' THEN try_cast(value AS TIMESTAMP)::VARCHAR
                WHEN inferred_type = 'boolean' THEN lower(value)
                ELSE value
            END
            ORDER BY column_name) AS content
    FROM ${landed_cells} JOIN ${profile_schema} USING (table_name, column_name)
    WHERE file_path IS NOT NULL
    GROUP BY table_name, file_path, record_number
)
SELECT table_name, total_records, count(DISTINCT content) AS distinct_records,
    total_records - count(DISTINCT content) AS duplicate_records
FROM ${profile_row_counts} LEFT JOIN records USING (table_name)
GROUP BY table_name, total_records
