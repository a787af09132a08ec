SELECT mmsi, port_id, arrival_time, departure_time,
       if(len(draughts) > 1, draughts[1], NULL) AS draught_in,
       if(len(draughts) > 1, draughts[-1], NULL) AS draught_out, draught_out - draught_in AS change_m
FROM (SELECT mmsi, port AS port_id, min(report_time) AS arrival_time, max(report_time) AS departure_time,
             [d FOR d IN list_append(list(draught ORDER BY m), last(next_draught ORDER BY m)) IF d > 0]
             AS draughts
      FROM (SELECT *, fix_no - row_number() OVER (PARTITION BY mmsi, port ORDER BY m) AS run
            FROM (SELECT mmsi, m, fix_no, draught,
                         lead(draught) OVER (PARTITION BY mmsi ORDER BY m) AS next_draught FROM legs)
            JOIN port_fixes USING (mmsi, m))
      GROUP BY mmsi, port, run HAVING max(m) - min(m) >= 900)
