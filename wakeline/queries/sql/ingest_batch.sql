WITH loaded AS (
    SELECT mmsi, count(longitude) AS points,
           count(DISTINCT (report_time, mobile_type, nav_status, data_source_type, rot, sog, cog,
                           whole(heading), draught, cargo_type, destination, eta)) AS sent,
           first([longitude, latitude] ORDER BY report_time, arrival)
               FILTER (longitude IS NOT NULL) AS start
    FROM clean_as_one_batch GROUP BY mmsi
)
SELECT mmsi,
       coalesce(sent, 0) + (SELECT count(*) FROM stored_message WHERE vessel_mmsi = mmsi) AS messages,
       coalesce(points, 0) + coalesce(len(trajectory), 0)
       - if(start[1] = trajectory[-1].x AND start[2] = trajectory[-1].y, 1, 0) AS vertices
FROM (SELECT mmsi FROM stored_vessel UNION SELECT mmsi FROM loaded)
LEFT JOIN loaded USING (mmsi) LEFT JOIN stored_trajectory USING (mmsi)
