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
        lag(end_station_id) OVER w AS prev_station,
        lag(end_timestamp) OVER w AS prev_end
    FROM t
    WINDOW w AS (PARTITION BY bike_id ORDER BY start_timestamp ASC NULLS FIRST, end_timestamp ASC NULLS FIRST,
                 journey_id ASC NULLS FIRST, start_station_id ASC NULLS FIRST, end_station_id ASC NULLS FIRST)
)
SELECT bike_id, prev_station AS from_station, start_station_id AS to_station, prev_end AS left_at, start_timestamp AS picked_at
FROM seq
WHERE prev_station IS NOT NULL AND start_station_id <> prev_station
