SELECT order_id, payment_sequential, customer_id, order_purchase_timestamp::DATE AS sale_date, payment_type,
    try_cast(payment_installments AS DOUBLE) AS installments, payment_value,
    if(round(sum(payment_value) OVER whole, 2) > 0, payment_value / sum(payment_value) OVER whole, NULL)
        AS share_of_order
FROM ${clean_order_payments} JOIN ${clean_orders} USING (order_id)
WINDOW whole AS (PARTITION BY order_id)
