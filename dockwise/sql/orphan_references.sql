-- inputs: trips, stations, bikes
WITH refs AS (
    SELECT 'start_station' AS reference, start_station_id AS id,
           start_station_id IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL) AS known FROM trips
    UNION ALL
    SELECT 'end_station', end_station_id,
           end_station_id IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL) FROM trips
    UNION ALL
    SELECT 'bike', bike_id, bike_id IN (SELECT bike_id FROM bikes WHERE bike_id IS NOT NULL) FROM trips
)
SELECT reference,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE id IS NOT NULL AND NOT known) AS BIGINT) AS unknown_rows,
       CAST(count(DISTINCT CASE WHEN id IS NOT NULL AND NOT known THEN id END) AS BIGINT) AS unknown_ids
FROM refs GROUP BY reference
