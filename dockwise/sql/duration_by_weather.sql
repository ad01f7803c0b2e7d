-- inputs: trips, weather
SELECT w.weather_desc, CAST(count(*) AS BIGINT) AS trips, avg(j.journey_duration_minutes) AS mean_minutes,
       min(j.journey_duration_minutes) AS min_minutes, max(j.journey_duration_minutes) AS max_minutes,
       CAST(quantile_cont(j.journey_duration_minutes, 0.5) AS DOUBLE) AS median_minutes
FROM trips j
LEFT JOIN weather w ON CAST(j.start_timestamp AS DATE) = w.weather_date AND hour(j.start_timestamp) = w.weather_hour
GROUP BY w.weather_desc
