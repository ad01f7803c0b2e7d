-- inputs:
SELECT source_file, file_row, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT (journey_duration, journey_id, end_date, end_month, end_year, end_hour, end_minute,
           end_station_id, start_date, start_month, start_year, start_hour, start_minute, start_station_id, bike_id)) AS BIGINT) AS texts,
       CAST(count(DISTINCT loaded_at) AS BIGINT) AS loads
FROM journey_raw
GROUP BY source_file, file_row
HAVING count(*) > 1
