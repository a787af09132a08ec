SELECT mmsi, arg_min(name, arrival) AS name, nullif(arg_min(imo, arrival), 'Unknown') AS imo,
       arg_min(ship_type, arrival) AS ship_type, country,
       count(DISTINCT (report_time, mobile_type, nav_status, data_source_type, rot, sog, cog,
                       whole(heading), draught, cargo_type, destination, eta)) AS messages,
       count(longitude) AS vertices,
       min(epoch(report_time)) FILTER (longitude IS NOT NULL) AS first_m,
       max(epoch(report_time)) FILTER (longitude IS NOT NULL) AS last_m
FROM clean_as_one_batch LEFT JOIN countries ON id::VARCHAR = left(mmsi::VARCHAR, 3)
GROUP BY mmsi, country
