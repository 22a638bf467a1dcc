SELECT (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS days_late,
    count(DISTINCT order_id) AS order_count, count(*) AS review_count,
    avg(try_cast(review_score AS DOUBLE)) AS avg_review_score,
    count(*) FILTER (try_cast(review_score AS DOUBLE) <= 2) AS negative_reviews
FROM ${clean_order_reviews} JOIN ${delivered_orders} USING (order_id)
GROUP BY ALL
