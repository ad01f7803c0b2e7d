-- inputs: trips, stations
WITH visits AS (
    SELECT start_station_id AS station_id FROM trips WHERE start_station_id IS NOT NULL
    UNION ALL
    SELECT end_station_id FROM trips WHERE end_station_id IS NOT NULL
)
SELECT s.station_id, s.station_name, s.sector, CAST(count(*) AS BIGINT) AS total_activity
FROM visits v
JOIN stations s ON v.station_id = s.station_id
GROUP BY s.station_id, s.station_name, s.sector
ORDER BY total_activity DESC, s.station_id ASC NULLS LAST, s.station_name ASC NULLS LAST, s.sector ASC NULLS LAST
LIMIT 10
