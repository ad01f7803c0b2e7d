-- inputs: trips, weather
WITH t AS (
    SELECT CAST(date_trunc('month', start_timestamp) AS DATE) AS month, count(*) AS trips
    FROM trips WHERE start_timestamp IS NOT NULL GROUP BY 1
),
r AS (
    SELECT CAST(date_trunc('month', weather_date) AS DATE) AS month, sum(casual_users) AS casual,
           sum(registered_users) AS registered, sum(total_users) AS total
    FROM weather WHERE weather_date IS NOT NULL GROUP BY 1
)
SELECT coalesce(t.month, r.month) AS month, CAST(coalesce(t.trips, 0) AS BIGINT) AS trips,
       CAST(r.casual AS BIGINT) AS casual, CAST(r.registered AS BIGINT) AS registered, CAST(r.total AS BIGINT) AS total,
       CASE WHEN r.casual + r.registered <> 0 THEN CAST(r.casual AS DOUBLE) / (r.casual + r.registered) END AS casual_share
FROM t FULL OUTER JOIN r ON t.month = r.month
