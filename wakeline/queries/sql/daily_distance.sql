SELECT mmsi, report_time::DATE AS report_day, count(*) AS fixes, count(*) FILTER (counts) AS legs,
       coalesce(sum(leg_m) FILTER (counts), 0) AS distance_m,
       coalesce(sum(leg_seconds) FILTER (counts), 0)::BIGINT AS tracked_seconds
FROM (SELECT *, leg_seconds <= 1800 AND leg_m / leg_seconds <= 50 * 1852 / 3600 AS counts FROM legs)
GROUP BY ALL
