-- inputs:
WITH long AS (
    SELECT 'journey_duration' AS column_name, journey_duration AS value FROM journey_raw
    UNION ALL SELECT 'journey_id', journey_id FROM journey_raw
    UNION ALL SELECT 'end_date', end_date FROM journey_raw
    UNION ALL SELECT 'end_month', end_month FROM journey_raw
    UNION ALL SELECT 'end_year', end_year FROM journey_raw
    UNION ALL SELECT 'end_hour', end_hour FROM journey_raw
    UNION ALL SELECT 'end_minute', end_minute FROM journey_raw
    UNION ALL SELECT 'end_station_id', end_station_id FROM journey_raw
    UNION ALL SELECT 'start_date', start_date FROM journey_raw
    UNION ALL SELECT 'start_month', start_month FROM journey_raw
    UNION ALL SELECT 'start_year', start_year FROM journey_raw
    UNION ALL SELECT 'start_hour', start_hour FROM journey_raw
    UNION ALL SELECT 'start_minute', start_minute FROM journey_raw
    UNION ALL SELECT 'start_station_id', start_station_id FROM journey_raw
    UNION ALL SELECT 'bike_id', bike_id FROM journey_raw
)
SELECT column_name,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE value IS NOT NULL AND trim(value) = '') AS BIGINT) AS blank_count,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_count,
       CAST(min(length(value)) AS INTEGER) AS min_length,
       CAST(max(length(value)) AS INTEGER) AS max_length
FROM long GROUP BY column_name
