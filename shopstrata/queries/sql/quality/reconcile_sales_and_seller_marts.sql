SELECT order_purchase_timestamp::DATE AS sale_date, count(order_item_id) AS sales_items,
    count(order_item_id) FILTER (s.seller_id IS NOT NULL) AS seller_items,
    count(order_item_id) FILTER (s.seller_id IS NULL) AS unmatched_items,
    round(coalesce(sum(price), 0), 2) AS sales_revenue,
    round(coalesce(sum(price) FILTER (s.seller_id IS NOT NULL), 0), 2) AS seller_revenue,
    round(coalesce(sum(price) FILTER (s.seller_id IS NULL), 0), 2) AS unmatched_revenue
FROM ${delivered_items} LEFT JOIN ${clean_sellers} s USING (seller_id)
GROUP BY ALL
