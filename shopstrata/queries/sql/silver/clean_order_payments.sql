SELECT *
FROM ${typed_order_payments}
QUALIFY row_number() OVER (
    PARTITION BY order_id, payment_sequential
    ORDER BY _ingestion_timestamp DESC, payment_type, payment_installments, payment_value, _source_file) = 1
