SELECT * EXCLUDE (_ingestion_timestamp),
    concat_ws(',',
        if(freight_value >= 0, NULL, 'bad_freight'),
        if(price >= 0, NULL, 'bad_price'),
        if(order_id IS NULL OR order_item_id IS NULL, 'missing_key', NULL),
        if(order_id IN (SELECT order_id FROM raw_orders), NULL, 'unknown_order'),
        if(product_id IN (SELECT product_id FROM raw_products), NULL, 'unknown_product'),
        if(seller_id IN (SELECT seller_id FROM raw_sellers), NULL, 'unknown_seller')) AS reasons
FROM ${clean_order_items}
WHERE reasons <> ''
