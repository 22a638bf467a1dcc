WITH earlier AS (
    SELECT *
    FROM ${order_loads}
    WHERE _ingestion_timestamp < '2024-12-01'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingestion_timestamp DESC) = 1
), pairs AS (
    SELECT n.order_id, o._source_file IS NULL AS is_new, o.order_status AS old_status, n.order_status AS new_status,
        to_json(o) AS old_row, to_json(n) AS new_row
    FROM ${clean_orders} n LEFT JOIN earlier o ON n.order_id IS NOT DISTINCT FROM o.order_id
), compared AS (
    SELECT *, [c FOR c IN json_keys(new_row)[2:8] IF (old_row ->> c) IS DISTINCT FROM (new_row ->> c)] AS differing
    FROM pairs
)
SELECT order_id, if(is_new, 'insert', 'update') AS change_type, old_status, new_status,
    if(is_new, NULL, array_to_string(differing, ',')) AS changed_columns
FROM compared
WHERE is_new OR len(differing) > 0
