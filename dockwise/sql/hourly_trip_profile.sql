-- inputs: trips, weather
WITH calendar AS (
    SELECT weather_date, weather_hour, bool_and(is_workingday) AS is_workingday
    FROM weather
    WHERE weather_timestamp IS NOT NULL AND is_workingday IS NOT NULL
    GROUP BY weather_date, weather_hour
    HAVING bool_and(is_workingday) = bool_or(is_workingday)
),
per_hour AS (
    SELECT CAST(start_timestamp AS DATE) AS d, CAST(hour(start_timestamp) AS INTEGER) AS h, count(*) AS trips
    FROM trips WHERE start_timestamp IS NOT NULL GROUP BY ALL
)
SELECT c.is_workingday, c.weather_hour AS hour_of_day, CAST(count(*) AS BIGINT) AS hours,
       CAST(coalesce(sum(p.trips), 0) AS BIGINT) AS trips,
       CAST(coalesce(sum(p.trips), 0) AS DOUBLE) / count(*) AS mean_trips
FROM calendar c
LEFT JOIN per_hour p ON c.weather_date = p.d AND c.weather_hour = p.h
GROUP BY c.is_workingday, c.weather_hour
