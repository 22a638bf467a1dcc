-- Every bronze payment with a typed amount.
SELECT * REPLACE (
    try_cast(payment_value AS DOUBLE) AS payment_value,
    _ingestion_timestamp::TIMESTAMP AS _ingestion_timestamp)
FROM raw_order_payments
