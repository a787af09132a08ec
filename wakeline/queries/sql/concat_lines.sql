SELECT p.mmsi, p.batch_id, points, points - count(*) FILTER (v.batch_id = p.batch_id) AS skipped,
       count(v.m) FILTER (v.batch_id IS NULL OR v.batch_id <= p.batch_id) AS vertices
FROM (SELECT mmsi, batch_id, count(x) AS points FROM points GROUP BY ALL) p
LEFT JOIN loaded_vertices v ON v.mmsi = p.mmsi
GROUP BY p.mmsi, p.batch_id, points
