-- inputs: trips, stations
WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, file_row ORDER BY loaded_at) AS rn FROM trips
    ) WHERE rn = 1
),
days AS (
    SELECT DISTINCT CAST(start_timestamp AS DATE) AS day FROM firsts WHERE start_timestamp IS NOT NULL
),
ids AS (
    SELECT station_id, max(capacity) AS capacity FROM stations WHERE station_id IS NOT NULL GROUP BY station_id
),
changes AS (
    SELECT station_id, minute, sum(change) AS change FROM (
        SELECT start_station_id AS station_id, start_timestamp AS minute, -1 AS change FROM firsts
        UNION ALL
        SELECT end_station_id, end_timestamp, 1 FROM firsts
    ) WHERE minute IS NOT NULL GROUP BY station_id, minute
),
balances AS (
    SELECT station_id, CAST(minute AS DATE) AS day,
           sum(change) OVER (PARTITION BY station_id, CAST(minute AS DATE) ORDER BY minute) AS balance
    FROM changes
),
daily AS (
    SELECT i.station_id, d.day, greatest(0, coalesce(-min(b.balance), 0)) AS low, greatest(0, coalesce(max(b.balance), 0)) AS high
    FROM ids i CROSS JOIN days d LEFT JOIN balances b ON b.station_id = i.station_id AND b.day = d.day
    GROUP BY i.station_id, d.day
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY low) AS low_rank,
           row_number() OVER (PARTITION BY station_id ORDER BY high) AS high_rank,
           count(*) OVER (PARTITION BY station_id) AS n
    FROM daily
),
needs AS (
    SELECT station_id, min(low) FILTER (WHERE 100 * low_rank >= 95 * n) AS bikes,
           min(high) FILTER (WHERE 100 * high_rank >= 95 * n) AS free_docks
    FROM ranked GROUP BY station_id
)
SELECT i.station_id, CAST(coalesce(bikes, 0) AS BIGINT) AS bikes, CAST(coalesce(free_docks, 0) AS BIGINT) AS free_docks,
       CAST(coalesce(bikes, 0) + coalesce(free_docks, 0) AS BIGINT) AS docks, i.capacity
FROM ids i LEFT JOIN needs USING (station_id)
