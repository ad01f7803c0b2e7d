-- inputs: stations
SELECT * FROM stations
