-- inputs: trips
SELECT CAST(date_diff('day', CAST(start_timestamp AS DATE), CAST(loaded_at AS DATE)) AS INTEGER) AS days_late,
       CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT source_file) AS BIGINT) AS file_count
FROM trips WHERE start_timestamp IS NOT NULL
GROUP BY 1
