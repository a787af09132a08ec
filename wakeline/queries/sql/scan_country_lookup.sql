SELECT mmsi, country_id AS stored_country_id, id AS country_id, country
FROM stored_vessel LEFT JOIN countries ON id::VARCHAR = left(mmsi::VARCHAR, 3)
