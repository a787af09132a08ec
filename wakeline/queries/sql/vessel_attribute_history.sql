WITH told AS (
    SELECT *, row_number() OVER (PARTITION BY mmsi, attribute ORDER BY report_time, batch_id, seq) AS place
    FROM (SELECT mmsi, report_time, batch_id, seq,
                 unnest(['name', 'imo', 'call_sign', 'ship_type']) AS attribute,
                 unnest([name, imo, call_sign, ship_type]) AS attribute_value
          FROM clean)
    WHERE is_known(attribute_value)
),
versions AS (
    SELECT mmsi, attribute, attribute_value, min(place) AS place, min(report_time) AS valid_from,
           count(*) AS reports
    FROM (SELECT *, place - row_number() OVER (PARTITION BY mmsi, attribute, attribute_value
                                               ORDER BY place) AS run FROM told)
    GROUP BY mmsi, attribute, attribute_value, run
)
SELECT * EXCLUDE (place), row_number() OVER history AS version_no,
       lead(valid_from) OVER history AS valid_to
FROM versions WINDOW history AS (PARTITION BY mmsi, attribute ORDER BY place)
