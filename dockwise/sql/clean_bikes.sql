-- inputs: bikes
SELECT * FROM bikes
