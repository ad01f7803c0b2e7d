-- inputs: trips, weather
WITH paired AS (
    SELECT w.weather_code
    FROM trips j
    LEFT JOIN weather w
        ON CAST(j.start_timestamp AS DATE) = w.weather_date AND hour(j.start_timestamp) = w.weather_hour
)
SELECT
    CAST(count(*) AS BIGINT) AS total_journeys,
    CAST(count(*) FILTER (WHERE weather_code IN (3, 4)) AS BIGINT) AS rainy_journeys,
    CASE WHEN count(*) = 0 THEN 0.0
         ELSE CAST(count(*) FILTER (WHERE weather_code IN (3, 4)) AS DOUBLE) * 100.0 / count(*) END AS percentage_rainy
FROM paired
