SELECT w.mmsi, p.port AS port_id, p.report_time AS arrival_time, sum(lain)::BIGINT AS waited_seconds
FROM (SELECT *
      FROM (SELECT mmsi, m, latitude, longitude, sog,
                   m - lag(m) OVER (PARTITION BY mmsi ORDER BY m) AS lain FROM fixes)
      SEMI JOIN (FROM places_in_areas WHERE kind = 'anchorage') USING (longitude, latitude)
      ANTI JOIN port_fixes USING (mmsi, m)
      WHERE sog BETWEEN 0 AND 0.5 AND lain <= 1800) w
ASOF JOIN port_fixes p ON w.mmsi = p.mmsi AND w.m < p.m
GROUP BY ALL
