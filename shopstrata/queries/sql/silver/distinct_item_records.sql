WITH contents AS (
    SELECT struct_pack(order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value)
            AS content,
        count(*) AS copies, min(_ingestion_timestamp)::TIMESTAMP AS first_ingested,
        max(_ingestion_timestamp)::TIMESTAMP AS last_ingested
    FROM raw_order_items
    GROUP BY ALL
)
SELECT content.*, sha256(json_merge_patch('{}', to_json(content))::VARCHAR) AS _record_hash,
    copies, first_ingested, last_ingested
FROM contents
