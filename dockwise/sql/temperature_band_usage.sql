-- inputs: trips, weather
WITH readings AS (
    SELECT weather_date, weather_hour, CAST(5 * floor(temp_celsius / 5) AS INTEGER) AS band_low
    FROM weather WHERE weather_timestamp IS NOT NULL AND temp_celsius IS NOT NULL
),
per_hour AS (
    SELECT CAST(start_timestamp AS DATE) AS d, CAST(hour(start_timestamp) AS INTEGER) AS h, count(*) AS trips
    FROM trips WHERE start_timestamp IS NOT NULL GROUP BY ALL
)
SELECT band_low, CAST(count(*) AS BIGINT) AS readings, CAST(coalesce(sum(p.trips), 0) AS BIGINT) AS trips,
       CAST(coalesce(sum(p.trips), 0) AS DOUBLE) / count(*) AS trips_per_reading
FROM readings r LEFT JOIN per_hour p ON r.weather_date = p.d AND r.weather_hour = p.h
GROUP BY band_low
