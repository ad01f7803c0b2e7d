-- inputs:
SELECT 'journey_raw' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM journey_raw
UNION ALL SELECT 'station_raw', CAST(count(*) AS BIGINT) FROM station_raw
UNION ALL SELECT 'bike_raw', CAST(count(*) AS BIGINT) FROM bike_raw
UNION ALL SELECT 'weather_raw', CAST(count(*) AS BIGINT) FROM weather_raw
