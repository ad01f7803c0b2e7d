-- inputs: trips, weather
SELECT j.journey_id, j.start_timestamp, j.journey_duration_minutes, j.start_station_id,
       w.weather_code, w.weather_desc, w.temp_celsius, w.is_workingday
FROM trips j
LEFT JOIN weather w ON CAST(j.start_timestamp AS DATE) = w.weather_date AND hour(j.start_timestamp) = w.weather_hour
