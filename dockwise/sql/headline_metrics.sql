-- inputs: trips, stations, bikes, weather
WITH visits AS (
    SELECT start_station_id AS station_id FROM trips WHERE start_station_id IS NOT NULL
    UNION ALL
    SELECT end_station_id FROM trips WHERE end_station_id IS NOT NULL
),
top_station AS (
    SELECT s.station_id, s.station_name, s.sector, CAST(count(*) AS BIGINT) AS total_activity
    FROM visits v JOIN stations s ON v.station_id = s.station_id
    GROUP BY s.station_id, s.station_name, s.sector
    ORDER BY total_activity DESC, s.station_id ASC NULLS LAST, s.station_name ASC NULLS LAST, s.sector ASC NULLS LAST
    LIMIT 1
),
top_color AS (
    SELECT b.bike_color, CAST(count(*) AS BIGINT) AS journey_count
    FROM trips j JOIN bikes b ON j.bike_id = b.bike_id
    GROUP BY b.bike_color
    ORDER BY journey_count DESC, b.bike_color ASC NULLS LAST
    LIMIT 1
),
rainy AS (
    SELECT CASE WHEN count(*) = 0 THEN 0.0
                ELSE CAST(count(*) FILTER (WHERE w.weather_code IN (3, 4)) AS DOUBLE) * 100.0 / count(*) END
               AS percentage_rainy
    FROM trips j
    LEFT JOIN weather w ON CAST(j.start_timestamp AS DATE) = w.weather_date AND hour(j.start_timestamp) = w.weather_hour
),
clear AS (
    SELECT avg(j.journey_duration_minutes) AS avg_duration_minutes_clear_days
    FROM trips j
    JOIN weather w ON CAST(j.start_timestamp AS DATE) = w.weather_date AND hour(j.start_timestamp) = w.weather_hour
    WHERE w.weather_code = 1
)
SELECT
    (SELECT station_name FROM top_station) AS top_station_name,
    (SELECT total_activity FROM top_station) AS top_station_activity,
    (SELECT bike_color FROM top_color) AS top_color,
    (SELECT journey_count FROM top_color) AS top_color_journeys,
    rainy.percentage_rainy,
    (SELECT avg_duration_minutes_clear_days FROM clear) AS avg_duration_minutes_clear_days
FROM rainy
