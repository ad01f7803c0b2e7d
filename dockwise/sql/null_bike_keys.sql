-- inputs: bikes
SELECT CAST(count(*) FILTER (WHERE bike_id IS NULL) AS BIGINT) AS null_count FROM bikes
