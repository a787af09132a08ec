SELECT * FROM ais_reports WHERE latitude <= 90 AND NOT isnan(latitude)
