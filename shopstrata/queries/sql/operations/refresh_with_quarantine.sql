WITH all_records AS ${landed_records}, landed AS (FROM all_records WHERE len(fields) = len(header)),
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
        raw_products AS (FROM all_products),
        invalid AS ${quarantine_order_items},
        damaged AS ${quarantine_shifted_reviews}
    SELECT mart_name AS table_name, sale_date, mart_rows AS row_count, total_count, total_value
    FROM (
        WITH raw_order_items AS (
            FROM all_order_items i
            ANTI JOIN invalid q
                ON i.order_id IS NOT DISTINCT FROM q.order_id AND i.order_item_id IS NOT DISTINCT FROM q.order_item_id
        ), raw_order_reviews AS (
            FROM all_order_reviews
            WHERE NOT regexp_matches(coalesce(order_id, ''), '^\d{4}-\d\d-\d\d')
                AND NOT regexp_matches(coalesce(review_score, ''), '^\d{4}-\d\d-\d\d')
                AND (review_comment_message IS NULL OR coalesce(review_creation_date, review_answer_timestamp) NOTNULL)
        )
        FROM ${mart_control_totals}
    )
    UNION ALL
    SELECT 'quarantine_malformed_records', NULL, count(*), NULL, NULL FROM all_records WHERE len(fields) <> len(header)
    UNION ALL
    SELECT 'quarantine_shifted_reviews', NULL, count(*), NULL, NULL FROM damaged
    UNION ALL
    SELECT 'quarantine_order_items', NULL, count(*), NULL, NULL FROM invalid
)
