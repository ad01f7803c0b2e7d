-- inputs: trips
SELECT journey_id, start_timestamp, end_timestamp, journey_duration_seconds,
       CAST(date_diff('second', start_timestamp, end_timestamp) - journey_duration_seconds AS BIGINT) AS gap_seconds
FROM trips
WHERE journey_duration_seconds IS NOT NULL AND start_timestamp IS NOT NULL AND end_timestamp IS NOT NULL
  AND abs(date_diff('second', start_timestamp, end_timestamp) - journey_duration_seconds) > 120
