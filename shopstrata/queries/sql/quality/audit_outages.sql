WITH entries AS (
    SELECT counted.*, error_message, row_number() OVER log AS position,
        count(*) FILTER (counted.status = 'SUCCESS') OVER log AS successes
    FROM ${audit_backfill_counts} counted JOIN ingestion_audit_log USING (log_id)
    WINDOW log AS (PARTITION BY counted.table_name ORDER BY counted.load_end_time, log_id)
), outages AS (
    SELECT table_name, (row_number() OVER (PARTITION BY table_name ORDER BY successes))::INT AS outage_number,
        min(load_end_time) AS first_failure, max(load_end_time) AS last_failure, count(*) AS failed_loads,
        arg_max(error_message, position) AS last_error, max(position) + 1 AS position
    FROM entries
    WHERE status <> 'SUCCESS'
    GROUP BY table_name, successes
)
SELECT outages.* EXCLUDE (position), load_end_time AS recovered_at, rows_loaded AS recovery_rows
FROM outages LEFT JOIN entries USING (table_name, position)
