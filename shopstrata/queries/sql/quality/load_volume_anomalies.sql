WITH loaded AS (
    SELECT table_name, _ingestion_timestamp::DATE AS load_date, count(*) AS records
    FROM ${bronze_lineage}
    GROUP BY ALL
), calendar AS (
    SELECT table_name, unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY))::DATE AS load_date
    FROM loaded
    GROUP BY table_name
), compared AS (
    SELECT table_name, load_date, coalesce(records, 0) AS rows_loaded,
        if(count(*) OVER week = 7, sum(coalesce(records, 0)) OVER week / 7, NULL) AS usual_rows
    FROM calendar LEFT JOIN loaded USING (table_name, load_date)
    WINDOW week AS (PARTITION BY table_name ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT *,
    CASE
        WHEN usual_rows IS NULL THEN 'new'
        WHEN rows_loaded = 0 AND usual_rows > 0 THEN 'missing'
        WHEN rows_loaded * 2 < usual_rows THEN 'low'
        WHEN rows_loaded > usual_rows * 2 THEN 'high'
        ELSE 'normal'
    END AS volume_status
FROM compared
