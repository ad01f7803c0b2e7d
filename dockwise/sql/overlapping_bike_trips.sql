-- inputs: trips
WITH t AS (
    SELECT DISTINCT journey_id, journey_duration_seconds, journey_duration_minutes, start_station_id, end_station_id,
           bike_id, start_timestamp, end_timestamp
    FROM trips
    WHERE bike_id IS NOT NULL AND start_timestamp IS NOT NULL AND end_timestamp IS NOT NULL
      AND end_timestamp >= start_timestamp
),
k AS (
    SELECT *, row_number() OVER (ORDER BY start_timestamp, journey_id IS NOT NULL, coalesce(journey_id, 0), end_timestamp,
        start_station_id IS NOT NULL, coalesce(start_station_id, 0), end_station_id IS NOT NULL, coalesce(end_station_id, 0),
        journey_duration_seconds IS NOT NULL, coalesce(journey_duration_seconds, 0),
        journey_duration_minutes IS NOT NULL, coalesce(journey_duration_minutes, 0)) AS ord
    FROM t
)
SELECT a.bike_id, a.journey_id AS a_journey_id, a.start_timestamp AS a_start, a.end_timestamp AS a_end,
       b.journey_id AS b_journey_id, b.start_timestamp AS b_start, b.end_timestamp AS b_end
FROM k a JOIN k b
  ON a.bike_id = b.bike_id AND a.ord < b.ord
 AND a.start_timestamp < b.end_timestamp AND b.start_timestamp < a.end_timestamp
