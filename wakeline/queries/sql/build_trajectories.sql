SELECT mmsi, row_number() OVER (PARTITION BY mmsi ORDER BY m, batch_id, seq) AS vertex_no, x, y, m
FROM points WHERE x IS NOT NULL
UNION ALL SELECT mmsi, 0, NULL, NULL, NULL FROM tracks WHERE len(trajectory) = 0
