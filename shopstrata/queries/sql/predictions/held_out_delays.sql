-- The orders whose risk of delay is scored, with the outcome.
SELECT order_id, is_delayed
FROM ${delivered_orders}
WHERE sale_date >= '2024-10-01' AND order_id IS NOT NULL AND delivery_days IS NOT NULL
    AND order_estimated_delivery_date IS NOT NULL
