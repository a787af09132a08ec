SELECT DISTINCT mmsi, id AS country_id, country
FROM valid LEFT JOIN countries ON id::VARCHAR = left(mmsi::VARCHAR, 3)
