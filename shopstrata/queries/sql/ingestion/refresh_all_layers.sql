-- The landed records join bronze as of their landing time, and the marts are then stated over the grown tables.
WITH landed AS ${landed_records},
    all_orders AS ${grown_orders},
    all_order_items AS ${grown_order_items},
    all_order_payments AS ${grown_order_payments},
    all_order_reviews AS ${grown_order_reviews},
    all_customers AS ${grown_customers},
    all_sellers AS ${grown_sellers},
    all_products AS ${grown_products}
FROM (
    WITH raw_orders AS (FROM all_orders),
        raw_order_items AS (FROM all_order_items),
        raw_order_payments AS (FROM all_order_payments),
        raw_order_reviews AS (FROM all_order_reviews),
        raw_customers AS (FROM all_customers),
        raw_sellers AS (FROM all_sellers),
        raw_products AS (FROM all_products)
    FROM ${mart_control_totals}
)
