SELECT batch_id, raw_rows, placed_rows,
       (SELECT count(*) FROM valid v WHERE v.batch_id = b.batch_id) AS valid_rows,
       count(seq) AS clean_rows,
       (SELECT count(*) FROM messages g WHERE g.batch_id = b.batch_id) AS messages,
       count(longitude) AS points, count(DISTINCT mmsi) AS vessels,
       min(report_time) AS first_time, max(report_time) AS last_time
FROM (SELECT batch_id, count(*) AS raw_rows, count(*) FILTER (latitude <= 90) AS placed_rows
      FROM normalised GROUP BY batch_id) b
LEFT JOIN clean USING (batch_id)
GROUP BY b.batch_id, raw_rows, placed_rows
