-- Goes through every single day of every listing, which the library avoids.
WITH receipts AS (
    SELECT product_id, seller_id, try_cast(trim(received_at) AS TIMESTAMP) AS moment,
        try_cast(trim(units) AS DOUBLE) AS amount
    FROM raw_stock_receipts
    QUALIFY row_number() OVER (
        PARTITION BY receipt_id ORDER BY _ingestion_timestamp DESC, product_id, seller_id, moment, amount
    ) = 1
), movements AS (
    SELECT product_id, seller_id, day, sum(received) AS received, sum(sold) AS sold
    FROM (
        SELECT product_id, seller_id, moment::DATE AS day, amount AS received, 0 AS sold FROM receipts
        UNION ALL
        SELECT product_id, seller_id, order_purchase_timestamp::DATE, 0, 1
        FROM ${clean_order_items} JOIN ${clean_orders} USING (order_id)
        WHERE coalesce(order_status, '') NOT IN ('canceled', 'unavailable')
    )
    WHERE product_id NOTNULL AND seller_id NOTNULL AND day NOTNULL AND received NOTNULL
    GROUP BY ALL
), days AS (
    SELECT product_id, seller_id,
        unnest(generate_series(first_day, (SELECT max(day) FROM movements), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT product_id, seller_id, min(day) AS first_day FROM movements GROUP BY ALL)
), levels AS (
    SELECT *, sum(received - sold) OVER (PARTITION BY product_id, seller_id ORDER BY day) AS stock
    FROM days LEFT JOIN movements USING (product_id, seller_id, day)
), listings AS (
    SELECT product_id, seller_id, sum(received) AS units_received, sum(sold)::BIGINT AS units_sold,
        arg_max(stock, day) AS units_on_hand, avg(greatest(stock, 0)) AS avg_stock,
        sum(sold) / nullif(avg(greatest(stock, 0)), 0) AS turnover,
        count(*) FILTER (stock <= 0) AS stockout_days,
        count(*) FILTER (stock <= 0 AND day_before > 0) AS stockouts
    FROM (SELECT *, lag(stock, 1, 1) OVER (PARTITION BY product_id, seller_id ORDER BY day) AS day_before FROM levels)
    GROUP BY ALL
)
SELECT product_id, seller_id, product_category_name, seller_state, listings.* EXCLUDE (product_id, seller_id)
FROM listings
LEFT JOIN ${clean_sellers} USING (seller_id)
LEFT JOIN ${clean_products} USING (product_id)
