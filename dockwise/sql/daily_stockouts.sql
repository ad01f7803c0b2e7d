-- inputs: trips, stations
WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, file_row ORDER BY loaded_at) AS rn FROM trips
    ) WHERE rn = 1
),
known AS (
    SELECT station_id, any_value(capacity) AS capacity FROM stations
    WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) = 1 AND any_value(capacity) IS NOT NULL
),
moves AS (
    SELECT start_station_id AS station_id, CAST(start_timestamp AS DATE) AS day, CAST(hour(start_timestamp) AS INTEGER) AS hour, -1 AS change
    FROM firsts WHERE start_station_id IS NOT NULL AND start_timestamp IS NOT NULL
    UNION ALL
    SELECT end_station_id, CAST(end_timestamp AS DATE), CAST(hour(end_timestamp) AS INTEGER), 1
    FROM firsts WHERE end_station_id IS NOT NULL AND end_timestamp IS NOT NULL
),
nets AS (
    SELECT station_id, day, hour, sum(change) AS net FROM moves GROUP BY ALL
),
balances AS (
    SELECT n.station_id, n.day, n.hour, k.capacity,
           k.capacity + sum(n.net) OVER (PARTITION BY n.station_id, n.day ORDER BY n.hour
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
    FROM nets n JOIN known k ON n.station_id = k.station_id
)
SELECT station_id, day, CAST(min(hour) AS INTEGER) AS alert_hour,
       CAST(arg_min(balance, hour) AS BIGINT) AS balance, CAST(any_value(capacity) AS BIGINT) AS capacity
FROM balances WHERE balance <= 0
GROUP BY station_id, day
