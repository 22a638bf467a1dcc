FROM raw_order_reviews
UNION ALL
SELECT cell['review_id'], cell['order_id'], cell['review_score'], cell['review_comment_title'],
    cell['review_comment_message'], cell['review_creation_date'], cell['review_answer_timestamp'],
    modified_at, file_path
FROM landed
WHERE table_name = 'order_reviews'
