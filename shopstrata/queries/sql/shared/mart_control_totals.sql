-- Each mart's rows and control measures per sale date.
WITH measures(mart_name, sale_date, counted, valued) AS (
    SELECT 'mart_sales_performance', sale_date, total_items_sold, total_revenue FROM ${mart_sales_performance}
    UNION ALL
    SELECT 'mart_logistics_performance', sale_date, total_orders, total_delayed_orders
    FROM ${mart_logistics_performance}
    UNION ALL
    SELECT 'mart_payment_behavior', sale_date, total_transactions, total_volume FROM ${mart_payment_behavior}
    UNION ALL
    SELECT 'mart_customer_satisfaction', sale_date, total_reviews, negative_reviews
    FROM ${mart_customer_satisfaction}
    UNION ALL
    SELECT 'mart_seller_performance', sale_date, items_dispatched, total_revenue FROM ${mart_seller_performance}
)
SELECT mart_name, sale_date, count(*) AS mart_rows, sum(counted)::BIGINT AS total_count, sum(valued) AS total_value
FROM measures
GROUP BY ALL
