SELECT *
FROM ${typed_geolocation}
QUALIFY row_number() OVER (
    PARTITION BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng
    ORDER BY _ingestion_timestamp DESC, geolocation_city, geolocation_state, _source_file) = 1
