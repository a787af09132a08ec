SELECT batch_id, mmsi, count(x) AS vertices,
       coalesce(list({x: x, y: y, m: m} ORDER BY m, seq) FILTER (x IS NOT NULL), []) AS trajectory
FROM points GROUP BY batch_id, mmsi
