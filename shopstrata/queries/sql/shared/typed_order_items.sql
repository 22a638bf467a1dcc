-- Every bronze item with a typed date and amounts.
SELECT * REPLACE (
    try_cast(shipping_limit_date AS TIMESTAMP) AS shipping_limit_date,
    try_cast(price AS DOUBLE) AS price,
    try_cast(freight_value AS DOUBLE) AS freight_value,
    _ingestion_timestamp::TIMESTAMP AS _ingestion_timestamp)
FROM raw_order_items
