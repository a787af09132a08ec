SELECT left(mmsi::VARCHAR, 3) AS prefix, id IS NOT NULL AS is_listed, country,
       count(DISTINCT mmsi) AS vessels, count(*) AS reports
FROM clean LEFT JOIN countries ON id::VARCHAR = left(mmsi::VARCHAR, 3) GROUP BY ALL
