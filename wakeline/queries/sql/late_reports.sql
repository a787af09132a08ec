SELECT *, epoch(loaded_until - report_time)::BIGINT AS late_seconds
FROM (SELECT seq, batch_id, mmsi, report_time,
             (SELECT max(report_time) FROM clean e
              WHERE e.mmsi = c.mmsi AND e.batch_id < c.batch_id) AS loaded_until
      FROM clean c)
WHERE report_time < loaded_until
