-- inputs: trips, stations
WITH first_day AS (
    SELECT min(CAST(start_timestamp AS DATE)) AS d FROM trips
),
sector_stations AS (
    SELECT station_id, station_name, capacity FROM stations WHERE sector = 'Marylebone'
),
changes AS (
    SELECT ms.station_id, ms.station_name, ms.capacity, CAST(hour(j.start_timestamp) AS INTEGER) AS activity_hour, -1 AS bike_change
    FROM trips j JOIN sector_stations ms ON j.start_station_id = ms.station_id
    WHERE CAST(j.start_timestamp AS DATE) = (SELECT d FROM first_day)
    UNION ALL
    SELECT ms.station_id, ms.station_name, ms.capacity, CAST(hour(j.end_timestamp) AS INTEGER), 1
    FROM trips j JOIN sector_stations ms ON j.end_station_id = ms.station_id
    WHERE CAST(j.end_timestamp AS DATE) = (SELECT d FROM first_day)
),
hourly AS (
    SELECT station_id, station_name, capacity, activity_hour, CAST(sum(bike_change) AS BIGINT) AS hourly_net_change
    FROM changes GROUP BY ALL
),
running AS (
    SELECT *,
        CAST(sum(hourly_net_change) OVER (
            PARTITION BY station_id, station_name, capacity ORDER BY activity_hour
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_change
    FROM hourly
),
balanced AS (
    SELECT *,
        capacity + cumulative_change AS simulated_balance_uncapped,
        CASE WHEN capacity IS NOT NULL THEN greatest(0, least(capacity, capacity + cumulative_change)) END
            AS simulated_inventory
    FROM running
)
SELECT (SELECT d FROM first_day) AS activity_date, activity_hour, station_id, station_name, capacity,
       hourly_net_change, cumulative_change, simulated_balance_uncapped, CAST(simulated_inventory AS BIGINT) AS simulated_inventory
FROM balanced
WHERE simulated_inventory <= 0
