-- inputs: trips
WITH loads AS (
    SELECT loaded_at, max(start_timestamp) AS load_max FROM trips GROUP BY loaded_at
),
marks AS (
    SELECT loaded_at,
           max(load_max) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 48 HOUR AS watermark
    FROM loads
),
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, file_row ORDER BY loaded_at) AS rn FROM trips
    ) WHERE rn = 1
)
SELECT f.start_station_id AS station_id, date_trunc('hour', f.start_timestamp) AS window_start, CAST(count(*) AS BIGINT) AS departures
FROM firsts f JOIN marks m ON f.loaded_at = m.loaded_at
WHERE f.start_timestamp IS NOT NULL AND f.start_station_id IS NOT NULL
  AND (m.watermark IS NULL OR f.start_timestamp >= m.watermark)
GROUP BY 1, 2
