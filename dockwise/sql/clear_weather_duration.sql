-- inputs: trips, weather
SELECT avg(j.journey_duration_minutes) AS avg_duration_minutes_clear_days
FROM trips j
JOIN weather w ON CAST(j.start_timestamp AS DATE) = w.weather_date AND hour(j.start_timestamp) = w.weather_hour
WHERE w.weather_code = 1
