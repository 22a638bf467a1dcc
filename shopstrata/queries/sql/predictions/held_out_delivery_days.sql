-- The orders whose delivery days are predicted, with the outcome and the median of the earlier orders.
WITH timed AS (FROM ${delivered_orders} WHERE order_id IS NOT NULL AND delivery_days IS NOT NULL)
SELECT order_id, delivery_days AS actual_days,
    (SELECT median(delivery_days::DOUBLE) FROM timed WHERE sale_date < '2024-10-01') AS baseline_days
FROM timed
WHERE sale_date >= '2024-10-01'
