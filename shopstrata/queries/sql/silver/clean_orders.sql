SELECT *
FROM ${order_loads}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _ingestion_timestamp DESC) = 1
