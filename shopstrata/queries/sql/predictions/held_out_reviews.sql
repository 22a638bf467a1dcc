-- The commented reviews that are judged, with the outcome where there is one.
SELECT review_id, try_cast(review_score AS DOUBLE) <= 2 AS is_negative
FROM ${clean_order_reviews}
WHERE review_id IS NOT NULL AND review_comment_message IS NOT NULL
    AND (is_negative IS NULL OR review_creation_date IS NULL OR review_creation_date >= '2024-10-01')
