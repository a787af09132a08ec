SELECT v.mmsi, voyage_no, start_time, end_time, count(*) AS fixes,
       sum(leg_m) FILTER (report_time > start_time) AS distance_m,
       max(leg_seconds) FILTER (report_time > start_time) AS longest_gap_seconds,
       arg_max(destination, m) FILTER (is_known(destination)) AS destination
FROM (SELECT mmsi, row_number() OVER track AS voyage_no, s.end_time AS start_time,
             lead(s.start_time) OVER track AS end_time
      FROM stops s WINDOW track AS (PARTITION BY mmsi ORDER BY s.start_time)) v
JOIN legs l ON l.mmsi = v.mmsi AND report_time BETWEEN start_time AND end_time
GROUP BY v.mmsi, voyage_no, start_time, end_time
