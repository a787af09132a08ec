SELECT * EXCLUDE (ship_type) FROM new_vessels
