-- inputs: trips, stations
WITH visits AS (
    SELECT start_station_id AS station_id FROM trips WHERE start_station_id IS NOT NULL
    UNION ALL
    SELECT end_station_id FROM trips WHERE end_station_id IS NOT NULL
),
totals AS (
    SELECT s.station_id, s.station_name, s.sector, CAST(count(*) AS BIGINT) AS total_activity
    FROM visits v JOIN stations s ON v.station_id = s.station_id
    GROUP BY s.station_id, s.station_name, s.sector
),
ranked AS (
    SELECT *, CAST(row_number() OVER (
        PARTITION BY sector
        ORDER BY total_activity DESC, station_id ASC NULLS LAST, station_name ASC NULLS LAST
    ) AS INTEGER) AS rank_in_sector
    FROM totals
)
SELECT sector, rank_in_sector, station_id, station_name, total_activity FROM ranked WHERE rank_in_sector <= 3
