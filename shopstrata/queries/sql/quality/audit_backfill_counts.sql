WITH files AS (
    SELECT *, count(*) AS records FROM ${bronze_lineage} GROUP BY ALL
), assigned AS (
    SELECT log_id, _source_file, records
    FROM files JOIN ingestion_audit_log USING (table_name)
    WHERE status = 'SUCCESS' AND load_end_time >= _ingestion_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY table_name, _ingestion_timestamp, _source_file ORDER BY load_end_time, log_id) = 1
)
SELECT log_id, table_name, load_end_time::TIMESTAMP AS load_end_time, status,
    coalesce(sum(records), 0)::BIGINT AS rows_loaded, count(DISTINCT _source_file) AS files_loaded
FROM ingestion_audit_log LEFT JOIN assigned USING (log_id)
GROUP BY ALL
