-- inputs: stations
SELECT sector, CAST(count(*) AS BIGINT) AS row_count FROM stations GROUP BY sector
