-- inputs: trips, weather
WITH readings AS (
    SELECT weather_timestamp, weather_code, temp_celsius
    FROM weather
    WHERE weather_timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY weather_timestamp ORDER BY weather_code ASC NULLS LAST, temp_celsius ASC NULLS LAST) = 1
)
SELECT t.source_file, t.file_row, t.loaded_at, t.start_timestamp,
       CASE WHEN fresh THEN r.weather_timestamp END AS weather_timestamp,
       CASE WHEN fresh THEN r.weather_code END AS weather_code,
       CASE WHEN fresh THEN r.temp_celsius END AS temp_celsius
FROM (
    SELECT trips.*, readings AS r, readings.weather_timestamp >= start_timestamp - INTERVAL 3 HOUR AS fresh
    FROM trips ASOF LEFT JOIN readings ON trips.start_timestamp >= readings.weather_timestamp
) t
