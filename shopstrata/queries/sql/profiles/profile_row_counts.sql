SELECT table_name, count(*) FILTER (record_number > 1) AS total_records
FROM ${landed_lines}
GROUP BY ALL
