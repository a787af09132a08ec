WITH heard AS (
    SELECT mmsi, latitude, longitude, coalesce(sog BETWEEN 0 AND 0.5, false) AS still, moment
    FROM (SELECT *, valid_time(report_time) AS moment
          FROM (SELECT *, 0 AS feed FROM ais_reports UNION ALL SELECT *, 1 FROM offshore_reports))
    WHERE mmsi IS NOT NULL AND moment IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY mmsi, moment ORDER BY batch_id, seq, feed) = 1
), rests AS (
    SELECT mmsi, min(moment) AS since, max(moment) AS until,
           list(latitude ORDER BY latitude)[(count(*) + 1) // 2] AS y,
           list(longitude ORDER BY longitude)[(count(*) + 1) // 2] AS x
    FROM (SELECT *, count(*) FILTER (NOT still OR silence > 1800)
                    OVER (PARTITION BY mmsi ORDER BY moment) AS run
          FROM (SELECT *, epoch(moment - lag(moment) OVER (PARTITION BY mmsi ORDER BY moment)) AS silence
                FROM heard))
    WHERE still GROUP BY mmsi, run
), harboured AS (
    SELECT mmsi, since FROM rests JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    WHERE area_id IN (SELECT area_id FROM sea_areas WHERE kind IN ('port', 'anchorage'))
    GROUP BY mmsi, since, area_id
    HAVING bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
        OR count(*) FILTER ((y1 > y) != (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1
), at_sea AS (FROM rests ANTI JOIN harboured USING (mmsi, since))
SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, greatest(a.since, b.since) AS start_time,
       least(a.until, b.until) AS end_time, a.y AS latitude, a.x AS longitude,
       distance_m(a.y, a.x, b.y, b.x) AS distance_m
FROM at_sea a JOIN at_sea b ON a.mmsi < b.mmsi
WHERE epoch(end_time - start_time) >= 1800 AND distance_m <= 200
