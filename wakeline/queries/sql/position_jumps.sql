SELECT mmsi, count(leg_seconds) AS legs, count(*) FILTER (jump) AS jumps,
       count(*) FILTER (jump AND jumps_on) AS spikes, max(leg_m) FILTER (jump) AS longest_jump_m,
       min(report_time) FILTER (jump) AS first_jump_time
FROM (SELECT *, lead(jump) OVER (PARTITION BY mmsi ORDER BY m) AS jumps_on
      FROM (SELECT *, leg_m / leg_seconds > 50 * 1852 / 3600 AS jump FROM legs))
GROUP BY mmsi HAVING bool_or(jump)
