SELECT review_id, order_id, review_score, review_comment_message,
    _ingestion_timestamp::TIMESTAMP AS _ingestion_timestamp, _source_file,
    CASE
        WHEN regexp_matches(order_id, '^\d{4}-\d\d-\d\d') OR regexp_matches(review_score, '^\d{4}-\d\d-\d\d')
            THEN 'shifted'
        WHEN review_comment_message IS NOT NULL AND review_creation_date IS NULL
            AND review_answer_timestamp IS NULL THEN 'cut_short'
    END AS reason
FROM raw_order_reviews
WHERE reason IS NOT NULL
