-- Every CSV record of every dataset's files as a list of fields. Record 1 is the header.
WITH files AS (
    SELECT table_name, field_delimiter AS sep, file_path, modified_at,
        regexp_extract_all(file_text, '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM landing_files
    JOIN ingestion_config ON starts_with(file_path, replace(file_pattern, '*.csv', '/'))
), records AS (
    SELECT * EXCLUDE (records), unnest(records) AS record, generate_subscripts(records, 1) AS record_number
    FROM files
)
SELECT table_name, file_path, modified_at, record_number,
    [
        if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(record || sep, '((?:"[^"]*")+|[^' || sep || ']*)[' || sep || ']', 1)
    ] AS fields
FROM records
