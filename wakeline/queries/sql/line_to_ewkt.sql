SELECT mmsi, ewkt_of(trajectory) AS ewkt FROM stored_trajectory
