SELECT ship_type,
       (row_number() OVER (PARTITION BY ship_type ORDER BY vessels DESC, destination))::INTEGER AS place,
       destination, vessels, reports
FROM (SELECT ship_type, upper(replace(trim(destination, ' '), 'ß', 'SS')) AS destination,
             count(DISTINCT mmsi) AS vessels, count(*) AS reports
      FROM clean WHERE is_known(destination) GROUP BY 1, 2)
WHERE destination != '' QUALIFY place <= 10
