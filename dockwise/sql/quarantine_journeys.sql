-- inputs: trips
WITH flagged AS (
    SELECT source_file, file_row, loaded_at,
        list_filter([
            CASE WHEN journey_duration_seconds IS NULL OR journey_duration_seconds < 0 THEN 'bad_duration' END,
            CASE WHEN start_timestamp IS NULL THEN 'bad_start' END,
            CASE WHEN end_timestamp IS NULL THEN 'bad_end' END,
            CASE WHEN end_timestamp < start_timestamp THEN 'end_before_start' END,
            CASE WHEN start_station_id IS NULL THEN 'no_start_station' END,
            CASE WHEN end_station_id IS NULL THEN 'no_end_station' END,
            CASE WHEN bike_id IS NULL THEN 'no_bike' END
        ], lambda x: x IS NOT NULL) AS reasons
    FROM trips
)
SELECT * FROM flagged WHERE len(reasons) > 0
