SELECT mmsi, len(trajectory) AS vertices, ewkt_of(trajectory) AS ewkt FROM tracks
