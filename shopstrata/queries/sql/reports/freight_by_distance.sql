WITH routes AS (
    SELECT freight_value, delivery_days, is_delayed,
        2 * 6371 * asin(sqrt(
            sin(radians(c.latitude - s.latitude) / 2) ** 2
            + cos(radians(c.latitude)) * cos(radians(s.latitude)) * sin(radians(c.longitude - s.longitude) / 2) ** 2
        )) AS km
    FROM ${clean_order_items}
    JOIN ${delivered_orders} USING (order_id)
    LEFT JOIN ${dim_customer} c USING (customer_id)
    LEFT JOIN ${dim_seller} s USING (seller_id)
)
SELECT (floor(km / 250) * 250)::INT AS band_start_km, count(*) AS item_count, avg(km) AS avg_distance_km,
    avg(freight_value) AS avg_freight, avg(delivery_days) AS avg_delivery_days,
    count(*) FILTER (is_delayed) AS delayed_items
FROM routes
GROUP BY ALL
