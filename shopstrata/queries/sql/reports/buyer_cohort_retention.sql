WITH purchases AS (
    SELECT customer_unique_id AS buyer, date_trunc('month', sale_date)::DATE AS sale_month,
        min(sale_month) OVER (PARTITION BY buyer) AS cohort_month
    FROM ${delivered_orders} JOIN ${clean_customers} USING (customer_id)
    WHERE buyer IS NOT NULL AND sale_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT buyer) AS cohort_buyers FROM purchases GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, sale_month)::INT AS months_since, count(*) AS order_count,
    count(DISTINCT buyer) AS active_buyers, cohort_buyers, active_buyers / cohort_buyers AS retention
FROM purchases JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_buyers
