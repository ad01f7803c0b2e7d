-- inputs: trips, stations, bikes
SELECT
    j.journey_id,
    s.station_name AS nombre_estacion_inicio,
    s.sector AS sector_estacion_inicio,
    strftime(j.start_timestamp, '%d/%m/%Y') AS fecha_inicio,
    strftime(j.end_timestamp, '%d/%m/%Y') AS fecha_fin,
    e.station_name AS nombre_estacion_fin,
    e.sector AS sector_estacion_fin,
    b.bike_color AS color_bicicleta,
    j.bike_id
FROM trips j
LEFT JOIN stations s ON j.start_station_id = s.station_id
LEFT JOIN bikes b ON j.bike_id = b.bike_id
LEFT JOIN stations e ON j.end_station_id = e.station_id
