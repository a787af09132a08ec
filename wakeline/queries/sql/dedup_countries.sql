SELECT *, (SELECT count(*) FROM stored_vessel WHERE country_id = id) AS vessels FROM countries
