SELECT review_id, order_id, customer_id, order_purchase_timestamp::DATE AS sale_date,
    try_cast(review_score AS DOUBLE) AS review_score,
    coalesce(try_cast(review_score AS DOUBLE) <= 2, false) AS is_negative,
    coalesce(regexp_matches(review_comment_message, '[^ ]'), false) AS has_comment,
    date_sub('second', review_creation_date, review_answer_timestamp) AS answer_seconds,
    row_number() OVER (PARTITION BY order_id ORDER BY review_answer_timestamp DESC NULLS LAST, review_id) = 1
        AS is_latest
FROM ${clean_order_reviews} JOIN ${clean_orders} USING (order_id)
WHERE review_id IS NOT NULL
