SELECT i.*, customer_state, product_category_name
FROM ${delivered_items} i
LEFT JOIN ${clean_products} USING (product_id)
LEFT JOIN ${clean_customers} USING (customer_id)
