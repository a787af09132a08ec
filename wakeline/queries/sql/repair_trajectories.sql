SELECT mmsi, count(m) OVER (PARTITION BY mmsi ORDER BY m) AS vertex_no,
       v.vertex_no AS old_vertex_no, x, y, m
FROM stored_trajectory LEFT JOIN sound_vertices v USING (mmsi)
