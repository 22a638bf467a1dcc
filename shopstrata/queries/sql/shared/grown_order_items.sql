FROM raw_order_items
UNION ALL
SELECT cell['order_id'], cell['order_item_id'], cell['product_id'], cell['seller_id'],
    cell['shipping_limit_date'], cell['price'], cell['freight_value'], modified_at, file_path
FROM landed
WHERE table_name = 'order_items'
