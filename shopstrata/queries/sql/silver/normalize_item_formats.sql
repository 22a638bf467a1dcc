WITH kept AS (
    SELECT order_id, order_item_id, shipping_limit_date AS date_text, price AS price_text,
        freight_value AS freight_text, try_cast(date_text AS TIMESTAMP) AS date_read,
        try_cast(price_text AS DOUBLE) AS price_read, try_cast(freight_text AS DOUBLE) AS freight_read
    FROM raw_order_items
    QUALIFY row_number() OVER (
        PARTITION BY order_id, order_item_id
        ORDER BY _ingestion_timestamp DESC, product_id, seller_id, date_read, price_read, freight_read,
            _source_file, date_text, price_text, freight_text) = 1
), recovered AS (
    SELECT *,
        if(regexp_full_match(trim(date_text), '\d\d/\d\d/\d{4} \d\d:\d\d:\d\d'),
            try_strptime(trim(date_text), '%d/%m/%Y %H:%M:%S'), NULL) AS date_found,
        if(regexp_full_match(trim(price_text), '-?\d+,\d\d?'),
            replace(price_text, ',', '.'), NULL)::DOUBLE AS price_found,
        if(regexp_full_match(trim(freight_text), '-?\d+,\d\d?'),
            replace(freight_text, ',', '.'), NULL)::DOUBLE AS freight_found
    FROM kept
)
SELECT order_id, order_item_id, coalesce(date_read, date_found) AS shipping_limit_date,
    coalesce(price_read, price_found) AS price, coalesce(freight_read, freight_found) AS freight_value,
    list_count([epoch(date_found), price_found, freight_found])::INT AS recovered_values,
    (list_count([date_text, price_text, freight_text])
        - list_count([epoch(shipping_limit_date), price, freight_value]))::INT AS lost_values
FROM recovered
