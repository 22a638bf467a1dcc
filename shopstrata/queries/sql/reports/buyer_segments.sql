WITH known_orders AS ${clean_orders},
payments AS ${clean_order_payments},
buyers AS (
    SELECT customer_unique_id, max(order_purchase_timestamp)::DATE AS last_sale_date, count(*) AS order_count,
        round(coalesce(sum((SELECT sum(payment_value) FROM payments p WHERE p.order_id = o.order_id)), 0), 2)
            AS total_paid
    FROM known_orders o
    JOIN ${clean_customers} USING (customer_id)
    WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL AND customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT *, ((SELECT max(order_purchase_timestamp)::DATE FROM known_orders) - last_sale_date)::INT AS recency_days,
    CASE
        WHEN last_sale_date >= (SELECT max(order_purchase_timestamp)::DATE - 90 FROM known_orders)
            THEN if(order_count = 1, 'new', 'loyal')
        ELSE if(order_count = 1, 'lapsed', 'at_risk')
    END AS segment
FROM buyers
