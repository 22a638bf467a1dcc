SELECT *
FROM ${typed_order_reviews}
QUALIFY row_number() OVER (
    PARTITION BY review_id
    ORDER BY _ingestion_timestamp DESC, order_id, review_score, review_comment_title, review_comment_message,
        review_creation_date, review_answer_timestamp, _source_file) = 1
