-- inputs: trips, weather
WITH bounds AS (
    SELECT date_trunc('hour', min(start_timestamp)) AS lo, date_trunc('hour', max(start_timestamp)) AS hi FROM trips
),
hours AS (
    SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS hour_start FROM bounds WHERE lo IS NOT NULL
),
counts AS (
    SELECT date_trunc('hour', weather_timestamp) AS hour_start, count(*) AS n
    FROM weather WHERE weather_timestamp IS NOT NULL GROUP BY 1
)
SELECT h.hour_start, CAST(coalesce(c.n, 0) AS BIGINT) AS readings
FROM hours h LEFT JOIN counts c ON h.hour_start = c.hour_start
WHERE coalesce(c.n, 0) <> 1
