-- inputs: trips
SELECT journey_id, CAST(count(*) AS BIGINT) AS row_count
FROM trips WHERE journey_id IS NOT NULL GROUP BY journey_id HAVING count(*) > 1
