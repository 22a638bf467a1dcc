WITH sold AS (
    SELECT product_category_name, product_id, count(*) AS item_count, round(coalesce(sum(price), 0), 2) AS revenue
    FROM ${delivered_items} JOIN ${clean_products} USING (product_id)
    GROUP BY ALL
)
SELECT product_category_name,
    (row_number() OVER (PARTITION BY product_category_name ORDER BY revenue DESC, product_id))::INT AS revenue_rank,
    product_id, item_count, revenue
FROM sold
QUALIFY revenue_rank <= 10
