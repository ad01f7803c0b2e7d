-- inputs: trips, stations
WITH names AS (
    SELECT station_id, min(station_name) AS name FROM stations WHERE station_id IS NOT NULL GROUP BY station_id
),
routes AS (
    SELECT start_station_id, end_station_id, CAST(count(*) AS BIGINT) AS trips
    FROM trips WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
    GROUP BY ALL
)
SELECT r.start_station_id, r.end_station_id, a.name AS start_name, b.name AS end_name, r.trips
FROM routes r
JOIN names a ON r.start_station_id = a.station_id
JOIN names b ON r.end_station_id = b.station_id
ORDER BY r.trips DESC, r.start_station_id, r.end_station_id
LIMIT 20
