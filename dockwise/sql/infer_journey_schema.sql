-- inputs:
WITH lines AS (
    SELECT CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
    FROM journey_lines
    WHERE line_no <> 1
),
parts AS (
    SELECT string_split(text, ';') AS p FROM lines WHERE text <> ''
),
long AS (
    SELECT 0 AS position, nullif(p[1], '') AS value FROM parts
    UNION ALL SELECT 1 AS position, nullif(p[2], '') AS value FROM parts
    UNION ALL SELECT 2 AS position, nullif(p[3], '') AS value FROM parts
    UNION ALL SELECT 3 AS position, nullif(p[4], '') AS value FROM parts
    UNION ALL SELECT 4 AS position, nullif(p[5], '') AS value FROM parts
    UNION ALL SELECT 5 AS position, nullif(p[6], '') AS value FROM parts
    UNION ALL SELECT 6 AS position, nullif(p[7], '') AS value FROM parts
    UNION ALL SELECT 7 AS position, nullif(p[8], '') AS value FROM parts
    UNION ALL SELECT 8 AS position, nullif(p[9], '') AS value FROM parts
    UNION ALL SELECT 9 AS position, nullif(p[10], '') AS value FROM parts
    UNION ALL SELECT 10 AS position, nullif(p[11], '') AS value FROM parts
    UNION ALL SELECT 11 AS position, nullif(p[12], '') AS value FROM parts
    UNION ALL SELECT 12 AS position, nullif(p[13], '') AS value FROM parts
    UNION ALL SELECT 13 AS position, nullif(p[14], '') AS value FROM parts
    UNION ALL SELECT 14 AS position, nullif(p[15], '') AS value FROM parts
),
stats AS (
    SELECT position,
           count(value) AS n,
           count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+')) AS ints,
           count(*) FILTER (WHERE regexp_full_match(value, '-?[0-9]+\.[0-9]+')) AS decs,
           max(length(replace(value, '-', ''))) FILTER (WHERE regexp_full_match(value, '-?[0-9]+')) AS p_int,
           max(length(regexp_extract(value, '^-?([0-9]+)\.', 1))) FILTER (WHERE regexp_full_match(value, '-?[0-9]+\.[0-9]+')) AS before,
           max(length(regexp_extract(value, '\.([0-9]+)$', 1))) FILTER (WHERE regexp_full_match(value, '-?[0-9]+\.[0-9]+')) AS after,
           count(*) FILTER (WHERE value IS NULL) > 0 AS nullable
    FROM long GROUP BY position
)
SELECT 'c' || CAST(position + 1 AS VARCHAR) AS column_name,
       CAST(position AS INTEGER) AS position,
       CASE WHEN n = 0 THEN 'TEXT'
            WHEN ints = n THEN 'NUMBER(' || CAST(p_int AS VARCHAR) || ', 0)'
            WHEN decs = n THEN 'NUMBER(' || CAST(before + after AS VARCHAR) || ', ' || CAST(after AS VARCHAR) || ')'
            ELSE 'TEXT' END AS data_type,
       nullable
FROM stats
