-- inputs:
WITH lines AS (
    SELECT file_name, line_no,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM journey_lines
    WHERE line_no <> 1
),
parts AS (
    SELECT file_name, line_no, string_split(text, ';') AS p FROM lines WHERE text <> ''
)
SELECT file_name AS source_file, line_no,
       nullif(p[1], '') AS journey_duration, nullif(p[2], '') AS journey_id, nullif(p[3], '') AS end_date,
       nullif(p[4], '') AS end_month, nullif(p[5], '') AS end_year, nullif(p[6], '') AS end_hour,
       nullif(p[7], '') AS end_minute, nullif(p[8], '') AS end_station_id, nullif(p[9], '') AS start_date,
       nullif(p[10], '') AS start_month, nullif(p[11], '') AS start_year, nullif(p[12], '') AS start_hour,
       nullif(p[13], '') AS start_minute, nullif(p[14], '') AS start_station_id, nullif(p[15], '') AS bike_id
FROM parts
