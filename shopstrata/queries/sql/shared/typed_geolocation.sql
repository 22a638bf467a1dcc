-- Every bronze point with typed coordinates.
SELECT * REPLACE (
    try_cast(geolocation_lat AS DOUBLE) AS geolocation_lat,
    try_cast(geolocation_lng AS DOUBLE) AS geolocation_lng,
    _ingestion_timestamp::TIMESTAMP AS _ingestion_timestamp)
FROM raw_geolocation
