-- Typed stations with the name split into street and sector.
SELECT
    TRY_CAST(TRY_CAST(trim(station_id) AS DECIMAL(38, 0)) AS BIGINT) AS station_id,
    TRY_CAST(TRY_CAST(trim(capacity) AS DECIMAL(38, 0)) AS BIGINT) AS capacity,
    TRY_CAST(trim(latitude) AS DOUBLE) AS latitude,
    TRY_CAST(trim(longitude) AS DOUBLE) AS longitude,
    trim(split_part(trim(station_name, '"'), ',', 1)) AS station_name,
    CASE WHEN contains(trim(station_name, '"'), ',') THEN trim(split_part(trim(station_name, '"'), ',', 2))
         ELSE 'Unknown' END AS sector
FROM station_raw
