FROM raw_geolocation
UNION ALL
SELECT cell['geolocation_zip_code_prefix'], cell['geolocation_lat'], cell['geolocation_lng'],
    cell['geolocation_city'], cell['geolocation_state'], modified_at, file_path
FROM landed
WHERE table_name = 'geolocation'
