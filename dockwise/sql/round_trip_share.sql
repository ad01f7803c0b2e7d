-- inputs: trips, stations
SELECT start_station_id AS station_id, CAST(count(*) AS BIGINT) AS trips,
       CAST(count(*) FILTER (WHERE end_station_id = start_station_id) AS BIGINT) AS round_trips,
       CAST(count(*) FILTER (WHERE end_station_id = start_station_id) AS DOUBLE) / count(*) AS share
FROM trips
WHERE start_station_id IN (SELECT station_id FROM stations WHERE station_id IS NOT NULL)
GROUP BY start_station_id
