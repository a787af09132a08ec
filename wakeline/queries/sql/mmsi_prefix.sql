SELECT seq, left(mmsi::VARCHAR, 3) AS prefix FROM ais_reports
