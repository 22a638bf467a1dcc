WITH days AS (
    SELECT unnest(generate_series(
        min(order_purchase_timestamp)::DATE, max(order_purchase_timestamp)::DATE, INTERVAL 1 DAY))::DATE AS d
    FROM ${clean_orders}
)
SELECT d AS calendar_date, strftime(d, '%Y%m%d')::INT AS date_key, year(d)::INT AS calendar_year,
    quarter(d)::INT AS calendar_quarter, month(d)::INT AS calendar_month, day(d)::INT AS day_of_month,
    isodow(d)::INT AS day_of_week, isodow(d) >= 6 AS is_weekend, isoyear(d)::INT AS iso_year,
    week(d)::INT AS iso_week
FROM days
