WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip_code_prefix, geolocation_lat AS lat, geolocation_lng AS lng,
        geolocation_city AS city, geolocation_state AS state,
        abs(lat) <= 90 AND abs(lng) <= 180 AND NOT (lat = 0 AND lng = 0) AS is_valid,
        count(city) OVER (PARTITION BY zip_code_prefix, city) AS city_votes,
        count(state) OVER (PARTITION BY zip_code_prefix, state) AS state_votes
    FROM ${clean_geolocation}
    WHERE zip_code_prefix IS NOT NULL
)
SELECT zip_code_prefix, median(lat) FILTER (is_valid) AS latitude, median(lng) FILTER (is_valid) AS longitude,
    count(*) FILTER (is_valid) AS valid_points, first(city ORDER BY city_votes DESC, city) AS city_name,
    first(state ORDER BY state_votes DESC, state) AS state_code
FROM points
GROUP BY ALL
