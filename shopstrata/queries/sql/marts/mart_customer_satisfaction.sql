SELECT order_purchase_timestamp::DATE AS sale_date, customer_state, count(review_id) AS total_reviews,
    avg(try_cast(review_score AS DOUBLE)) AS avg_review_score,
    count(*) FILTER (try_cast(review_score AS DOUBLE) <= 2) AS negative_reviews
FROM ${located_reviews}
GROUP BY ALL
