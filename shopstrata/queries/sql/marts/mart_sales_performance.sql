SELECT order_purchase_timestamp::DATE AS sale_date, product_category_name, customer_state,
    count(order_item_id) AS total_items_sold, sum(price) AS total_revenue, sum(freight_value) AS total_freight
FROM ${sales_lines}
GROUP BY ALL
