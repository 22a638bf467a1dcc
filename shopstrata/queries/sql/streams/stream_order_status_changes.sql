WITH changes AS (
    SELECT order_id, _ingestion_timestamp AS changed_at, order_status
    FROM ${order_loads}
    WHERE order_id IS NOT NULL
    QUALIFY [order_status] IS DISTINCT FROM lag([order_status]) OVER (PARTITION BY order_id ORDER BY changed_at)
)
SELECT order_id, (row_number() OVER timeline)::INT AS change_number, changed_at,
    lag(order_status) OVER timeline AS old_status, order_status AS new_status,
    lag(changed_at) OVER timeline AS previous_change_at
FROM changes
WINDOW timeline AS (PARTITION BY order_id ORDER BY changed_at)
