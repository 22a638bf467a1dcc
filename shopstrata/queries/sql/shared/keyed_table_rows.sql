-- Every silver and mart row as JSON, and for each table one row that is not real, to name its columns.
FROM (
    SELECT 'orders', json_array(order_id), to_json(t)
    FROM (SELECT *, true AS _real FROM ${clean_orders} UNION ALL BY NAME SELECT false AS _real) t
    UNION ALL
    SELECT 'order_items', json_array(order_id, order_item_id), to_json(t)
    FROM (SELECT *, true AS _real FROM ${clean_order_items} UNION ALL BY NAME SELECT false AS _real) t
    UNION ALL
    SELECT 'order_payments', json_array(order_id, payment_sequential), to_json(t)
    FROM (SELECT *, true AS _real FROM ${clean_order_payments} UNION ALL BY NAME SELECT false AS _real) t
    UNION ALL
    SELECT 'order_reviews', json_array(review_id), to_json(t)
    FROM (SELECT *, true AS _real FROM ${clean_order_reviews} UNION ALL BY NAME SELECT false AS _real) t
    UNION ALL
    SELECT 'customers', json_array(customer_id), to_json(t)
    FROM (SELECT *, true AS _real FROM ${clean_customers} UNION ALL BY NAME SELECT false AS _real) t
    UNION ALL
    SELECT 'sellers', json_array(seller_id), to_json(t)
    FROM (SELECT *, true AS _real FROM ${clean_sellers} UNION ALL BY NAME SELECT false AS _real) t
    UNION ALL
    SELECT 'products', json_array(product_id), to_json(t)
    FROM (SELECT *, true AS _real FROM ${clean_products} UNION ALL BY NAME SELECT false AS _real) t
    UNION ALL
    SELECT 'geolocation', json_array(geolocation_zip_code_prefix, geolocation_lat, geolocation_lng), to_json(t)
    FROM (SELECT *, true AS _real FROM ${clean_geolocation} UNION ALL BY NAME SELECT false AS _real) t
    UNION ALL
    SELECT 'category_translation', json_array(product_category_name), to_json(t)
    FROM (SELECT *, true AS _real FROM ${clean_category_translation} UNION ALL BY NAME SELECT false AS _real) t
    UNION ALL
    SELECT 'mart_sales_performance', json_array(sale_date, product_category_name, customer_state), to_json(t)
    FROM (SELECT *, true AS _real FROM ${mart_sales_performance} UNION ALL BY NAME SELECT false AS _real) t
    UNION ALL
    SELECT 'mart_logistics_performance', json_array(sale_date, customer_state), to_json(t)
    FROM (SELECT *, true AS _real FROM ${mart_logistics_performance} UNION ALL BY NAME SELECT false AS _real) t
    UNION ALL
    SELECT 'mart_payment_behavior', json_array(sale_date, payment_type), to_json(t)
    FROM (SELECT *, true AS _real FROM ${mart_payment_behavior} UNION ALL BY NAME SELECT false AS _real) t
    UNION ALL
    SELECT 'mart_customer_satisfaction', json_array(sale_date, customer_state), to_json(t)
    FROM (SELECT *, true AS _real FROM ${mart_customer_satisfaction} UNION ALL BY NAME SELECT false AS _real) t
    UNION ALL
    SELECT 'mart_seller_performance', json_array(sale_date, seller_id), to_json(t)
    FROM (SELECT *, true AS _real FROM ${mart_seller_performance} UNION ALL BY NAME SELECT false AS _real) t
) AS keyed(table_name, row_key, content)
