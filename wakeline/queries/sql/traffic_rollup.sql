SELECT (3 - bit_count(grouping(report_day, country, ship_type)))::INTEGER AS detail_level,
       report_day, country, ship_type, count(*) AS messages, count(DISTINCT vessel_mmsi) AS vessels,
       avg(sog) FILTER (sog BETWEEN 0 AND 102.2) AS mean_sog
FROM (SELECT *, report_time::DATE AS report_day FROM stored_message)
LEFT JOIN named_vessels ON mmsi = vessel_mmsi
GROUP BY ROLLUP (report_day, country, ship_type) HAVING count(*) > 0
