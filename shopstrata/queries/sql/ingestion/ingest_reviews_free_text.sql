SELECT cell['review_id'] AS review_id,
    cell['order_id'] AS order_id,
    cell['review_score'] AS review_score,
    cell['review_comment_title'] AS review_comment_title,
    cell['review_comment_message'] AS review_comment_message,
    cell['review_creation_date'] AS review_creation_date,
    cell['review_answer_timestamp'] AS review_answer_timestamp,
    file_path AS source_file
FROM ${landed_records}
WHERE table_name = 'order_reviews'
