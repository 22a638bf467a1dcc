SELECT column_name, value AS key_value, count(*) AS approx_rows, (SELECT count(*) FROM raw_order_items) AS total_rows
FROM (UNPIVOT raw_order_items ON order_id, product_id, seller_id INTO NAME column_name VALUE value)
GROUP BY column_name, value
HAVING count(*) * 100 >= (SELECT count(*) FROM raw_order_items)
