-- Every bronze review with typed times.
SELECT * REPLACE (
    try_cast(review_creation_date AS TIMESTAMP) AS review_creation_date,
    try_cast(review_answer_timestamp AS TIMESTAMP) AS review_answer_timestamp,
    _ingestion_timestamp::TIMESTAMP AS _ingestion_timestamp)
FROM raw_order_reviews
