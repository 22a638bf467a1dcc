-- The days that are forecast, with what was sold then and on the same weekday just before the cutoff.
WITH series AS (
    SELECT product_category_name AS category, sale_date, sum(total_items_sold)::BIGINT AS items
    FROM ${mart_sales_performance}
    GROUP BY ALL
), days AS (
    SELECT category, unnest(range(28))::INT AS ahead
    FROM (SELECT DISTINCT category FROM series WHERE category IS NOT NULL AND sale_date < '2024-10-01')
)
SELECT days.category AS product_category_name, DATE '2024-10-01' + ahead AS forecast_date,
    coalesce(actual.items, 0) AS actual_items, coalesce(baseline.items, 0) AS baseline_items
FROM days
LEFT JOIN series actual ON actual.category = days.category AND actual.sale_date = DATE '2024-10-01' + ahead
LEFT JOIN series baseline ON baseline.category = days.category AND baseline.sale_date = DATE '2024-09-24' + ahead % 7
