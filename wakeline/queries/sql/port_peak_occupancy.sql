WITH stays AS (
    SELECT *, greatest(start_time, midnight) AS since
    FROM (SELECT *, unnest(generate_series(date_trunc('day', start_time), end_time, INTERVAL 1 DAY)) AS midnight
          FROM visits WHERE kind IN ('port', 'anchorage'))
)
SELECT area_id, midnight::DATE AS report_day, count(DISTINCT mmsi) AS vessels,
       max(present) AS peak_vessels, first(since ORDER BY present DESC, since) AS peak_time
FROM (SELECT *, (SELECT count(*) FROM visits v
                 WHERE v.area_id = s.area_id AND s.since BETWEEN v.start_time AND v.end_time) AS present
      FROM stays s)
GROUP BY area_id, midnight
