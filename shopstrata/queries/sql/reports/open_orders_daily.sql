WITH open_days AS (
    SELECT customer_state, sale_date, order_estimated_delivery_date::DATE AS promised,
        unnest(range(delivery_days))::INT AS age
    FROM ${delivered_orders} JOIN ${clean_customers} USING (customer_id)
)
SELECT sale_date + age AS backlog_date, customer_state, count(*) AS open_orders,
    count(*) FILTER (promised <= sale_date + age) AS overdue_orders, max(age) AS oldest_order_days
FROM open_days
GROUP BY backlog_date, customer_state
