SELECT table_name, file_path AS source_file, column_name, count(*) AS record_count,
    count(cell[column_name]) AS filled_values,
    coalesce(sum(length(cell[column_name])), 0)::BIGINT AS total_chars
FROM (SELECT *, unnest(header) AS column_name FROM ${landed_records})
GROUP BY ALL
