SELECT floor(longitude * 100)::INTEGER AS cell_x, floor(latitude * 100)::INTEGER AS cell_y,
       count(*) AS fixes, count(DISTINCT mmsi) AS vessels,
       coalesce(sum(dwell) FILTER (dwell <= 1800), 0)::BIGINT AS dwell_seconds,
       avg(sog) FILTER (sog BETWEEN 0 AND 102.2) AS mean_sog
FROM (SELECT *, lead(m) OVER (PARTITION BY mmsi ORDER BY m) - m AS dwell FROM fixes) GROUP BY ALL
