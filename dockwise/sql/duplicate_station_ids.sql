-- inputs: stations
SELECT station_id, CAST(count(*) AS BIGINT) AS row_count FROM stations GROUP BY station_id HAVING count(*) > 1
