WITH relations(child_table, child_column, parent_table) AS (
    VALUES
        ('orders', 'customer_id', 'customers'),
        ('order_items', 'order_id', 'orders'),
        ('order_items', 'product_id', 'products'),
        ('order_items', 'seller_id', 'sellers'),
        ('order_payments', 'order_id', 'orders'),
        ('order_reviews', 'order_id', 'orders'),
        ('products', 'product_category_name', 'category_translation'),
        ('customers', 'customer_zip_code_prefix', 'geolocation'),
        ('sellers', 'seller_zip_code_prefix', 'geolocation')
), children(child_table, parent_table, value) AS (
    SELECT 'orders', 'customers', customer_id FROM ${clean_orders}
    UNION ALL
    SELECT 'order_items', unnest(['orders', 'products', 'sellers']), unnest([order_id, product_id, seller_id])
    FROM ${clean_order_items}
    UNION ALL SELECT 'order_payments', 'orders', order_id FROM ${clean_order_payments}
    UNION ALL SELECT 'order_reviews', 'orders', order_id FROM ${clean_order_reviews}
    UNION ALL SELECT 'products', 'category_translation', product_category_name FROM ${clean_products}
    UNION ALL SELECT 'customers', 'geolocation', customer_zip_code_prefix FROM ${clean_customers}
    UNION ALL SELECT 'sellers', 'geolocation', seller_zip_code_prefix FROM ${clean_sellers}
), parents(parent_table, value) AS (
    SELECT 'customers', customer_id FROM raw_customers
    UNION SELECT 'orders', order_id FROM raw_orders
    UNION SELECT 'products', product_id FROM raw_products
    UNION SELECT 'sellers', seller_id FROM raw_sellers
    UNION SELECT 'category_translation', product_category_name FROM raw_category_translation
    UNION SELECT 'geolocation', geolocation_zip_code_prefix FROM raw_geolocation
)
SELECT r.*, count(c.child_table) AS child_rows, count(c.child_table) - count(c.value) AS null_keys,
    count(c.value) - count(p.value) AS orphan_rows,
    count(DISTINCT c.value) FILTER (p.value IS NULL) AS orphan_keys
FROM relations r
LEFT JOIN children c USING (child_table, parent_table)
LEFT JOIN parents p ON p.parent_table = c.parent_table AND p.value = c.value
GROUP BY ALL
