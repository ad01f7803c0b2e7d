-- inputs: trips, stations
SELECT a.sector AS from_sector, b.sector AS to_sector, CAST(count(*) AS BIGINT) AS trips,
       avg(j.journey_duration_minutes) AS mean_minutes
FROM trips j
JOIN stations a ON j.start_station_id = a.station_id
JOIN stations b ON j.end_station_id = b.station_id
GROUP BY a.sector, b.sector
