SELECT dimension, name, min(batch_id) AS batch_id FROM used_names GROUP BY ALL
UNION ALL SELECT 'mmsi', mmsi::VARCHAR, min(batch_id) FROM clean GROUP BY mmsi
