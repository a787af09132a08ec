SELECT mmsi, count(*) FILTER (report_time >= cutoff) AS messages_kept,
       count(*) FILTER (report_time < cutoff) AS messages_deleted,
       count(*) FILTER (m >= epoch(cutoff)) AS vertices_kept,
       count(*) FILTER (m < epoch(cutoff)) AS vertices_deleted,
       arg_min(m, vertex_no) FILTER (m >= epoch(cutoff)) AS first_m
FROM (SELECT *, TIMESTAMP '2024-03-27' AS cutoff
      FROM (SELECT vessel_mmsi AS mmsi, report_time FROM stored_message
            UNION ALL BY NAME SELECT mmsi FROM stored_trajectory
            UNION ALL BY NAME SELECT * FROM stored_vertices))
GROUP BY mmsi
