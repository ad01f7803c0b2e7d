-- inputs: trips, bikes
WITH fleet AS (SELECT DISTINCT bike_id FROM bikes WHERE bike_id IS NOT NULL),
usage AS (
    SELECT bike_id, CAST(count(*) AS BIGINT) AS trips, sum(journey_duration_minutes) AS total_minutes,
           min(start_timestamp) AS first_start, max(end_timestamp) AS last_end
    FROM trips WHERE bike_id IS NOT NULL GROUP BY bike_id
),
visited AS (
    SELECT bike_id, CAST(count(DISTINCT station_id) AS BIGINT) AS stations FROM (
        SELECT bike_id, start_station_id AS station_id FROM trips WHERE bike_id IS NOT NULL
        UNION ALL
        SELECT bike_id, end_station_id FROM trips WHERE bike_id IS NOT NULL
    ) GROUP BY bike_id
)
SELECT u.bike_id, u.trips, u.total_minutes, u.first_start, u.last_end, v.stations, f.bike_id IS NOT NULL AS known
FROM usage u JOIN visited v ON u.bike_id = v.bike_id LEFT JOIN fleet f ON u.bike_id = f.bike_id
