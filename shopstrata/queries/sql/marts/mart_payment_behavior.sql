SELECT order_purchase_timestamp::DATE AS sale_date, payment_type, count(*) AS total_transactions,
    sum(payment_value) AS total_volume, avg(try_cast(payment_installments AS DOUBLE)) AS avg_installments
FROM ${dated_payments}
GROUP BY ALL
