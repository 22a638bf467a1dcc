WITH answers AS (
    SELECT DISTINCT review_id, review_answer_timestamp AS answered, try_cast(review_score AS DOUBLE) AS score
    FROM ${typed_order_reviews}
    WHERE review_id IS NOT NULL AND answered IS NOT NULL AND score IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 7 DAYS AS window_end, count(*) AS answer_count,
    count(*) FILTER (score <= 2) AS negative_answers, avg((score <= 2)::INT) AS negative_share,
    avg(score) AS avg_review_score
FROM (SELECT score, (answered::DATE - unnest(range(7))::INT)::TIMESTAMP AS window_start FROM answers)
GROUP BY window_start
