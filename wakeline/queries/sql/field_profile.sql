WITH cells AS (
    FROM normalised UNPIVOT INCLUDE NULLS (text FOR field_name IN (
        report_time, mobile_type, nav_status, imo, call_sign, name, ship_type, cargo_type,
        position_fixing_device, destination, eta, data_source_type))
    SELECT batch_id, field_name, text
    UNION ALL BY NAME
    FROM normalised UNPIVOT INCLUDE NULLS (number FOR field_name IN (
        latitude, longitude, rot, sog, cog, heading, width, length, draught,
        to_bow, to_stern, to_port, to_starboard))
    SELECT batch_id, field_name, number
    UNION ALL BY NAME SELECT batch_id, 'mmsi' AS field_name, mmsi FROM normalised
)
SELECT batch_id, field_name, count(*) AS total_rows,
       count(*) - count(text) - count(number) - count(mmsi) AS missing_rows,
       count(*) FILTER (NOT is_known(text)) AS placeholder_rows,
       count(DISTINCT text) + count(DISTINCT number) + count(DISTINCT mmsi) AS distinct_values,
       max(length(text))::INTEGER AS max_length
FROM cells GROUP BY batch_id, field_name
