SELECT table_name, column_name, count(file_path) - count(value) AS null_count, count(file_path) AS total_records,
    (20000 * null_count + total_records) // (2 * total_records) / 100 AS null_percent
FROM ${landed_cells}
GROUP BY table_name, column_name
HAVING null_count > 0
