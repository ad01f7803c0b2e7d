-- inputs:
WITH parts AS (
    SELECT line_no, string_split(line, ',') AS p FROM sheet_lines WHERE file_name = 'sheets/stations_2011q4.csv'
)
SELECT line_no, p[1] AS c1, p[2] AS c2, p[3] AS c3, p[4] AS c4, p[5] AS c5, p[6] AS c6, p[7] AS c7 FROM parts
