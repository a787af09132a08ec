WITH moving AS (SELECT mmsi, m, report_time, latitude, longitude FROM fixes WHERE sog BETWEEN 2 AND 102.2)
SELECT mmsi_a, mmsi_b, contact_time::DATE AS report_day, count(*) AS contacts,
       min(contact_time) AS first_time, max(contact_time) AS last_time, min(apart) AS min_distance_m
FROM (SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, least(a.report_time, b.report_time) AS contact_time,
             distance_m(a.latitude, a.longitude, b.latitude, b.longitude) AS apart
      FROM moving a JOIN moving b ON b.m BETWEEN a.m - 30 AND a.m + 30)
WHERE sign(mmsi_b::HUGEINT - mmsi_a) = 1 AND apart <= 300 GROUP BY ALL
