SELECT to_port AS port_id, count(*) AS arrivals, count(*) FILTER (abs(eta_error) <= 1800) AS on_time,
       list(eta_error ORDER BY eta_error)[(count(*) + 1) // 2] AS median_error_seconds
FROM passages WHERE eta_error IS NOT NULL GROUP BY to_port
