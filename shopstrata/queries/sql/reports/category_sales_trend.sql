WITH daily AS (
    SELECT product_category_name, sale_date, sum(total_items_sold) AS items, sum(total_revenue) AS amount
    FROM ${mart_sales_performance}
    WHERE sale_date IS NOT NULL
    GROUP BY ALL
), grid AS (
    SELECT product_category_name,
        unnest((SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY) FROM daily))::DATE AS sale_date
    FROM (SELECT DISTINCT product_category_name FROM daily)
), series AS (
    SELECT grid.*, coalesce(items, 0)::BIGINT AS items_sold, coalesce(amount, 0) AS amount
    FROM grid
    LEFT JOIN daily
        ON grid.sale_date = daily.sale_date
        AND grid.product_category_name IS NOT DISTINCT FROM daily.product_category_name
)
SELECT * EXCLUDE (amount), round(amount, 2) AS revenue,
    round(sum(amount) OVER (days RANGE INTERVAL 6 DAYS PRECEDING), 2) AS revenue_7_days,
    round(sum(amount) OVER (days RANGE INTERVAL 27 DAYS PRECEDING), 2) AS revenue_28_days,
    round(sum(amount) OVER days, 2) AS revenue_to_date
FROM series
WINDOW days AS (PARTITION BY product_category_name ORDER BY sale_date)
