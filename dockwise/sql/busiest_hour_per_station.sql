-- inputs: trips
WITH per_hour AS (
    SELECT start_station_id AS station_id, CAST(hour(start_timestamp) AS INTEGER) AS h, count(*) AS n
    FROM trips WHERE start_station_id IS NOT NULL AND start_timestamp IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY n DESC, h ASC) AS r,
           sum(n) OVER (PARTITION BY station_id) AS total
    FROM per_hour
)
SELECT station_id, h AS peak_hour, CAST(n AS BIGINT) AS peak_departures, CAST(total AS BIGINT) AS total_departures
FROM ranked WHERE r = 1
