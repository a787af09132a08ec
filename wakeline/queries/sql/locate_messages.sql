SELECT vessel_mmsi, report_time, messages,
       CASE WHEN a.m = g.m THEN 'exact' WHEN b.m - a.m <= 1800 THEN 'interpolated' ELSE 'none' END
           AS located_by,
       CASE located_by WHEN 'exact' THEN a.x
            WHEN 'interpolated' THEN a.x + (b.x - a.x) * (g.m - a.m) / (b.m - a.m) END AS longitude,
       CASE located_by WHEN 'exact' THEN a.y
            WHEN 'interpolated' THEN a.y + (b.y - a.y) * (g.m - a.m) / (b.m - a.m) END AS latitude
FROM (SELECT vessel_mmsi, report_time, epoch(report_time) AS m, count(*) AS messages
      FROM stored_message WHERE vessel_mmsi IS NOT NULL GROUP BY ALL) g
ASOF LEFT JOIN sound_vertices a ON a.mmsi = vessel_mmsi AND g.m >= a.m
ASOF LEFT JOIN sound_vertices b ON b.mmsi = vessel_mmsi AND g.m < b.m
