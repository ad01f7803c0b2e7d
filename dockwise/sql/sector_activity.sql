-- inputs: trips, stations, bikes
WITH moves AS (
    SELECT start_station_id AS station_id, start_timestamp AS ts, bike_id, 'Departure' AS activity_type
    FROM trips WHERE start_station_id IS NOT NULL AND start_timestamp IS NOT NULL
    UNION ALL
    SELECT end_station_id, end_timestamp, bike_id, 'Arrival'
    FROM trips WHERE end_station_id IS NOT NULL AND end_timestamp IS NOT NULL
)
SELECT
    s.station_id,
    s.station_name,
    s.sector,
    CASE WHEN hour(m.ts) BETWEEN 7 AND 9 THEN 'Mañana (07-09)'
         WHEN hour(m.ts) BETWEEN 10 AND 16 THEN 'Valle (10-16)'
         WHEN hour(m.ts) BETWEEN 17 AND 23 THEN 'Tarde (17-23)'
         ELSE 'Noche/Madrugada (00-06)' END AS zona_horaria,
    b.bike_color,
    m.activity_type,
    CAST(count(*) AS BIGINT) AS numero_bicicletas
FROM moves m
LEFT JOIN stations s ON m.station_id = s.station_id
LEFT JOIN bikes b ON m.bike_id = b.bike_id
WHERE s.sector = 'Marylebone'
GROUP BY ALL
