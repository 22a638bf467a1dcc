SELECT table_name, file_path AS source_file,
    count(*) FILTER (len(fields) = len(header)) AS good_records,
    count(*) FILTER (len(fields) < len(header)) AS short_records,
    count(*) FILTER (len(fields) > len(header)) AS long_records
FROM ${landed_records}
GROUP BY ALL
