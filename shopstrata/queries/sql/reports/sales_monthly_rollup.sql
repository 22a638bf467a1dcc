SELECT (grouping(sale_month) + grouping(product_category_name) + grouping(customer_state))::INT AS rollup_level,
    sale_month, product_category_name, customer_state, sum(total_items_sold)::BIGINT AS total_items_sold,
    sum(total_revenue) AS total_revenue, sum(total_freight) AS total_freight
FROM (SELECT *, date_trunc('month', sale_date)::DATE AS sale_month FROM ${mart_sales_performance})
GROUP BY ROLLUP (sale_month, product_category_name, customer_state)
HAVING count(*) > 0
