-- inputs: trips, stations
WITH pos AS (
    SELECT station_id, arg_min(latitude, (latitude, longitude)) AS lat, arg_min(longitude, (latitude, longitude)) AS lon
    FROM stations
    WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0
    GROUP BY station_id
),
speeds AS (
    SELECT j.journey_id, j.start_station_id, j.end_station_id, j.journey_duration_seconds,
           2 * 6371000.0 * asin(least(1.0, sqrt(
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m
    FROM trips j
    JOIN pos a ON j.start_station_id = a.station_id
    JOIN pos b ON j.end_station_id = b.station_id
    WHERE j.journey_duration_seconds > 0
)
SELECT *, distance_m / journey_duration_seconds * 3.6 AS speed_kmh FROM speeds WHERE distance_m / journey_duration_seconds * 3.6 > 30
