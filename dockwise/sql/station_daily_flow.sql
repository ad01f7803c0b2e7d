-- inputs: trips
WITH moves AS (
    SELECT start_station_id AS station_id, CAST(start_timestamp AS DATE) AS day, 1 AS dep, 0 AS arr
    FROM trips WHERE start_station_id IS NOT NULL AND start_timestamp IS NOT NULL
    UNION ALL
    SELECT end_station_id, CAST(end_timestamp AS DATE), 0, 1
    FROM trips WHERE end_station_id IS NOT NULL AND end_timestamp IS NOT NULL
)
SELECT station_id, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net
FROM moves GROUP BY station_id, day
