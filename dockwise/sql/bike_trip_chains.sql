-- inputs: trips
WITH t AS (
    SELECT DISTINCT journey_id, journey_duration_seconds, journey_duration_minutes, start_station_id, end_station_id,
           bike_id, start_timestamp, end_timestamp
    FROM trips
    WHERE bike_id IS NOT NULL AND start_timestamp IS NOT NULL AND end_timestamp IS NOT NULL
      AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
),
seq AS (
    SELECT *,
        row_number() OVER w AS rn,
        lag(end_station_id) OVER w AS prev_station,
        lag(end_timestamp) OVER w AS prev_end
    FROM t
    WINDOW w AS (PARTITION BY bike_id ORDER BY start_timestamp ASC NULLS FIRST, end_timestamp ASC NULLS FIRST,
                 journey_id ASC NULLS FIRST, start_station_id ASC NULLS FIRST, end_station_id ASC NULLS FIRST)
),
flagged AS (
    SELECT *,
        CASE WHEN prev_station IS NOT NULL AND start_station_id = prev_station
                  AND start_timestamp >= prev_end AND start_timestamp <= prev_end + INTERVAL 30 MINUTE
             THEN 0 ELSE 1 END AS new_chain
    FROM seq
),
numbered AS (
    SELECT *, sum(new_chain) OVER (PARTITION BY bike_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS chain
    FROM flagged
)
SELECT bike_id,
       arg_min(start_timestamp, rn) AS chain_start,
       arg_max(end_timestamp, rn) AS chain_end,
       CAST(count(*) AS BIGINT) AS trips,
       arg_min(start_station_id, rn) AS first_station,
       arg_max(end_station_id, rn) AS last_station
FROM numbered
GROUP BY bike_id, chain
