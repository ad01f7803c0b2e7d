-- inputs: trips, bikes
SELECT b.bike_model, b.bike_color, CAST(count(*) AS BIGINT) AS trips, avg(j.journey_duration_minutes) AS mean_minutes
FROM trips j JOIN bikes b ON j.bike_id = b.bike_id
GROUP BY b.bike_model, b.bike_color
