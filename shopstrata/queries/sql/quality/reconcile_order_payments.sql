WITH due AS (
    SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS amount,
        count(*) - count(price + freight_value) AS unreadable
    FROM ${clean_order_items}
    GROUP BY order_id
), paid AS (
    SELECT order_id, coalesce(sum(payment_value), 0) AS amount, count(*) - count(payment_value) AS unreadable
    FROM ${clean_order_payments}
    GROUP BY order_id
)
SELECT order_id, order_status, round(coalesce(due.amount, 0), 2) AS amount_due,
    round(coalesce(paid.amount, 0), 2) AS amount_paid, round(amount_paid - amount_due, 2) AS difference,
    CASE
        WHEN due.amount IS NULL THEN 'no_items'
        WHEN paid.amount IS NULL THEN 'no_payments'
        WHEN due.unreadable + paid.unreadable > 0 THEN 'unreadable_amount'
        WHEN difference < 0 THEN 'underpaid'
        WHEN difference > 0 THEN 'overpaid'
    END AS finding
FROM ${clean_orders} LEFT JOIN due USING (order_id) LEFT JOIN paid USING (order_id)
WHERE order_id IS NOT NULL AND finding IS NOT NULL
