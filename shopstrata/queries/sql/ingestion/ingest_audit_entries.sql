WITH entries AS (
    SELECT table_name, unnest([1, 2]) AS run_number,
        NOT EXISTS (FROM landing_files WHERE starts_with(file_path, replace(file_pattern, '*.csv', '/'))) AS failed
    FROM ingestion_config
)
SELECT run_number, table_name, if(failed, 'FAILED', 'SUCCESS') AS status,
    if(run_number = 1, coalesce(total_records, 0), 0) AS records_inserted, failed AS has_error
FROM entries LEFT JOIN ${profile_row_counts} USING (table_name)
