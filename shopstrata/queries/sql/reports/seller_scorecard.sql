WITH sales AS (
    SELECT seller_id, seller_state, count(*) AS item_count, round(coalesce(sum(price), 0), 2) AS revenue,
        count(DISTINCT order_id) AS order_count,
        count(DISTINCT order_id) FILTER (order_delivered_customer_date > order_estimated_delivery_date)
            AS delayed_orders
    FROM ${seller_lines}
    GROUP BY ALL
), reviews AS (
    SELECT seller_id, count(*) AS n, avg(try_cast(review_score AS DOUBLE)) AS avg_review_score
    FROM (SELECT DISTINCT seller_id, order_id FROM ${seller_lines}) JOIN ${clean_order_reviews} USING (order_id)
    GROUP BY ALL
)
SELECT sales.*, coalesce(n, 0) AS review_count, avg_review_score, rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM sales LEFT JOIN reviews USING (seller_id)
