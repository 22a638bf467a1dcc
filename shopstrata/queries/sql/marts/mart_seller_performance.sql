SELECT order_purchase_timestamp::DATE AS sale_date, seller_id, seller_state,
    count(order_item_id) AS items_dispatched, sum(price) AS total_revenue,
    sum(freight_value) AS total_freight_managed
FROM ${seller_lines}
GROUP BY ALL
