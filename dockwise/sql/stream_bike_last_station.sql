-- inputs: trips
SELECT bike_id,
       arg_max(end_station_id, (end_timestamp, start_timestamp, journey_id, end_station_id)) AS last_station,
       max(end_timestamp) AS last_end
FROM trips
WHERE bike_id IS NOT NULL AND end_timestamp IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY bike_id
