SELECT mmsi, previous_time AS start_time, report_time AS end_time, leg_seconds AS gap_seconds,
       previous_latitude AS latitude, previous_longitude AS longitude, leg_m AS distance_m
FROM legs WHERE leg_seconds > 1800
