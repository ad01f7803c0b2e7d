-- inputs: stations
WITH pos AS (
    SELECT station_id, arg_min(latitude, (latitude, longitude)) AS lat, arg_min(longitude, (latitude, longitude)) AS lon
    FROM stations
    WHERE station_id IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND latitude <> 0
    GROUP BY station_id
),
pairs AS (
    SELECT a.station_id, b.station_id AS other,
           2 * 6371000.0 * asin(least(1.0, sqrt(
               pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS d
    FROM pos a JOIN pos b ON a.station_id <> b.station_id
)
SELECT station_id, arg_min(other, (d, other)) AS nearest_id, min(d) AS distance_m
FROM pairs GROUP BY station_id
