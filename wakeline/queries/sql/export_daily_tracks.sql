SELECT mmsi, report_day, part_no, len(line) AS vertices, ewkt_of(line) AS ewkt
FROM (SELECT mmsi, report_day, if(x IS NULL, 0, place // 500) + 1 AS part_no,
             coalesce(list({x: x, y: y, m: m} ORDER BY place) FILTER (x IS NOT NULL), []) AS line
      FROM (SELECT mmsi, report_time::DATE AS report_day, longitude AS x, latitude AS y,
                   epoch(report_time) AS m,
                   row_number() OVER (PARTITION BY mmsi, report_time::DATE, longitude IS NULL
                                      ORDER BY report_time, batch_id, seq) - 1 AS place
            FROM clean)
      GROUP BY ALL)
