WITH early_files AS (FROM landing_files WHERE modified_at < '2025-01-16')
SELECT run_number, layer_name, table_name, run_number::VARCHAR AS run_id, status,
    coalesce(
        landed_rows - lag(landed_rows, 1, 0) OVER (PARTITION BY layer_name, table_name ORDER BY run_number), table_rows
    ) AS rows_written,
    table_rows
FROM (
    FROM (WITH landing_files AS (FROM early_files) SELECT 1 AS run_number, * FROM ${refreshed_table_sizes})
    UNION ALL
    SELECT 2, * FROM ${refreshed_table_sizes}
)
