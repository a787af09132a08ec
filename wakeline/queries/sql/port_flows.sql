SELECT from_port, to_port, count(*) AS passages, count(DISTINCT mmsi) AS vessels,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds
FROM passages GROUP BY from_port, to_port
