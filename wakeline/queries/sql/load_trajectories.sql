SELECT mmsi, coalesce(vertex_no, 0) AS vertex_no, x, y, m
FROM (SELECT mmsi FROM stored_trajectory UNION SELECT mmsi FROM clean)
LEFT JOIN loaded_vertices USING (mmsi)
