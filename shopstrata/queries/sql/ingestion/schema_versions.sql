WITH layouts AS (
    SELECT table_name, fields, min((modified_at, file_path)) AS first_file,
        min(modified_at)::TIMESTAMP AS first_seen, count(*) AS file_count
    FROM ${landed_lines}
    WHERE record_number = 1
    GROUP BY ALL
), versions AS (
    SELECT *, row_number() OVER history AS version_number, lag(fields, 1, fields) OVER history AS previous
    FROM layouts
    WINDOW history AS (PARTITION BY table_name ORDER BY first_file)
)
SELECT table_name, version_number::INT AS version_number, array_to_string(fields, ',') AS column_names,
    first_seen, file_count,
    array_to_string(list_sort([c FOR c IN fields IF NOT list_contains(previous, c)]), ',') AS added_columns,
    array_to_string(list_sort([c FOR c IN previous IF NOT list_contains(fields, c)]), ',') AS dropped_columns
FROM versions
