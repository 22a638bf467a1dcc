WITH loads AS (
    SELECT seller_id, seller_state AS state_at_sale, _ingestion_timestamp::TIMESTAMP AS loaded
    FROM raw_sellers
    QUALIFY row_number() OVER (
        PARTITION BY seller_id, _ingestion_timestamp ORDER BY seller_zip_code_prefix, seller_city, seller_state) = 1
), periods AS (
    SELECT *, if(loaded = min(loaded) OVER (PARTITION BY seller_id), TIMESTAMP '0001-01-01', loaded) AS holds_from
    FROM loads
)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS sale_month, state_at_sale, count(*) AS item_count,
    sum(price) AS total_revenue, count(*) FILTER (state_at_sale IS DISTINCT FROM seller_state) AS moved_items
FROM ${seller_lines} i
ASOF JOIN periods p ON i.seller_id = p.seller_id AND order_purchase_timestamp >= holds_from
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
