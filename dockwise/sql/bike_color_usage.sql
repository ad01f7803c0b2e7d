-- inputs: trips, bikes
SELECT b.bike_color, CAST(count(*) AS BIGINT) AS journey_count
FROM trips j
JOIN bikes b ON j.bike_id = b.bike_id
GROUP BY b.bike_color
ORDER BY journey_count DESC, b.bike_color ASC NULLS LAST
