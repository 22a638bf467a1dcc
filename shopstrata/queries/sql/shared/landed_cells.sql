-- One row per landed record and column that any header of its dataset names.
WITH columns AS (
    SELECT DISTINCT table_name, unnest(fields) AS column_name FROM ${landed_lines} WHERE record_number = 1
)
SELECT table_name, column_name, file_path, record_number, cell[column_name] AS value
FROM columns LEFT JOIN ${landed_records} USING (table_name)
