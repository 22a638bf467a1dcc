WITH items AS (
    SELECT order_id, count(*) AS n, sum(price) AS total_price, sum(freight_value) AS total_freight
    FROM ${clean_order_items}
    GROUP BY ALL
), payments AS (
    SELECT order_id, count(*) AS n, sum(payment_value) AS total_paid FROM ${clean_order_payments} GROUP BY ALL
), reviews AS (
    SELECT order_id, count(*) AS n, avg(try_cast(review_score AS DOUBLE)) AS avg_review_score
    FROM ${clean_order_reviews}
    GROUP BY ALL
)
SELECT order_id, customer_id, order_status, order_purchase_timestamp::DATE AS sale_date,
    coalesce(items.n, 0) AS item_count, total_price, total_freight, coalesce(payments.n, 0) AS payment_count,
    total_paid, coalesce(reviews.n, 0) AS review_count, avg_review_score,
    (order_delivered_customer_date::DATE - sale_date)::INT AS delivery_days,
    coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS is_delayed
FROM ${clean_orders}
LEFT JOIN items USING (order_id)
LEFT JOIN payments USING (order_id)
LEFT JOIN reviews USING (order_id)
WHERE order_id IS NOT NULL
