SELECT mmsi, report_time AS tick_time, latitude, longitude, false AS interpolated
FROM fixes WHERE m % 600 = 0
UNION ALL
SELECT mmsi, previous_time + to_seconds(elapsed),
       previous_latitude + (latitude - previous_latitude) * elapsed / leg_seconds,
       previous_longitude + (longitude - previous_longitude) * elapsed / leg_seconds, true
FROM (SELECT *, unnest(range(600 - (previous_m % 600 + 600) % 600, leg_seconds, 600)) AS elapsed
      FROM legs WHERE leg_seconds <= 1800)
