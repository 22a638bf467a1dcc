WITH target AS (
    SELECT *
    FROM ${typed_order_items}
    WHERE _ingestion_timestamp < '2024-10-01'
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY _ingestion_timestamp DESC, product_id, seller_id, shipping_limit_date, price, freight_value) = 1
)
SELECT n.* EXCLUDE (_source_file),
    CASE
        WHEN n._ingestion_timestamp < '2024-10-01' THEN 'untouched'
        WHEN t._ingestion_timestamp IS NULL THEN 'inserted'
        WHEN (n.product_id, n.seller_id, n.shipping_limit_date, n.price, n.freight_value)
            IS DISTINCT FROM (t.product_id, t.seller_id, t.shipping_limit_date, t.price, t.freight_value)
            THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM ${clean_order_items} n
LEFT JOIN target t
    ON n.order_id IS NOT DISTINCT FROM t.order_id AND n.order_item_id IS NOT DISTINCT FROM t.order_item_id
