-- Every landed record beside its file's header, and its values by column name.
WITH lines AS ${landed_lines}
SELECT r.*, h.fields AS header,
    map(h.fields, [nullif(r.fields[i], '') FOR i IN range(1, len(h.fields) + 1)]) AS cell
FROM lines r JOIN lines h USING (table_name, file_path)
WHERE h.record_number = 1 AND r.record_number > 1
