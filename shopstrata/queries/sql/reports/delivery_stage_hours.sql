WITH stages AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS sale_month, customer_state,
        coalesce(order_delivered_customer_date > order_estimated_delivery_date, false) AS is_delayed,
        epoch(order_approved_at - order_purchase_timestamp) / 3600 AS approval,
        epoch(order_delivered_carrier_date - order_approved_at) / 3600 AS handling,
        epoch(order_delivered_customer_date - order_delivered_carrier_date) / 3600 AS transit
    FROM ${clean_orders}
    JOIN ${clean_customers} USING (customer_id)
    WHERE order_status = 'delivered'
)
SELECT sale_month, customer_state, is_delayed, count(*) AS order_count,
    avg(approval) FILTER (WHERE approval >= 0) AS avg_approval_hours,
    avg(handling) FILTER (WHERE handling >= 0) AS avg_handling_hours,
    avg(transit) FILTER (WHERE transit >= 0) AS avg_transit_hours
FROM stages
GROUP BY ALL
