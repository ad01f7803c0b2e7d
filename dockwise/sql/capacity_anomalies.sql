-- inputs: trips, stations
WITH per_hour AS (
    SELECT start_station_id AS station_id, CAST(start_timestamp AS DATE) AS activity_date,
           CAST(hour(start_timestamp) AS INTEGER) AS activity_hour, CAST(count(DISTINCT bike_id) AS BIGINT) AS distinct_bikes
    FROM trips
    WHERE start_station_id IS NOT NULL AND start_timestamp IS NOT NULL AND bike_id IS NOT NULL
    GROUP BY ALL
)
SELECT p.station_id, p.activity_date, p.activity_hour, p.distinct_bikes, s.capacity
FROM per_hour p JOIN stations s ON p.station_id = s.station_id
WHERE s.capacity IS NOT NULL AND p.distinct_bikes > s.capacity
