SELECT *
FROM ${typed_order_items}
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY _ingestion_timestamp DESC, product_id, seller_id, shipping_limit_date, price, freight_value,
        _source_file) = 1
