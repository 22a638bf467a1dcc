SELECT sale_date, customer_state, count(order_id) AS total_orders, avg(delivery_days) AS avg_delivery_days,
    count(*) FILTER (is_delayed) AS total_delayed_orders
FROM ${delivered_orders} JOIN ${clean_customers} USING (customer_id)
GROUP BY ALL
