SELECT mmsi, min(report_time) AS start_time, max(report_time) AS end_time, nav_status,
       count(*) AS fixes
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY mmsi ORDER BY m) AS run
      FROM (SELECT *, m - lag(m) OVER track > 1800 OR nav_status != lag(nav_status) OVER track AS opens
            FROM fixes WHERE nav_status IS NOT NULL WINDOW track AS (PARTITION BY mmsi ORDER BY m)))
GROUP BY mmsi, run, nav_status
