WITH added AS (
    SELECT dimension AS table_name, added_in_batch AS batch_id FROM lookups
    UNION ALL SELECT 'mid', NULL FROM stored_mid
    UNION ALL SELECT 'mid', (SELECT min(batch_id) FROM ais_reports)
              FROM countries ANTI JOIN stored_mid USING (id)
    UNION ALL SELECT 'vessel', NULL FROM stored_vessel
    UNION ALL SELECT 'vessel', batch_id FROM new_vessels
    UNION ALL SELECT 'ais_message', NULL FROM stored_message
    UNION ALL SELECT 'ais_message', batch_id FROM messages
    UNION ALL SELECT 'vessel_trajectory', NULL FROM stored_trajectory
    UNION ALL SELECT 'vessel_trajectory', min(batch_id)
              FROM clean ANTI JOIN stored_trajectory USING (mmsi) GROUP BY mmsi
),
wanted AS (
    SELECT batch_id, unnest(['ship_type', 'mobile_type', 'nav_status', 'mid', 'vessel',
                             'ais_message', 'vessel_trajectory']) AS table_name
    FROM (SELECT DISTINCT batch_id FROM ais_reports)
)
SELECT w.batch_id, w.table_name, count(*) FILTER (a.batch_id = w.batch_id) AS rows_added,
       count(a.table_name) FILTER (a.batch_id IS NULL OR a.batch_id <= w.batch_id) AS rows_after
FROM wanted w LEFT JOIN added a ON a.table_name = w.table_name
GROUP BY w.batch_id, w.table_name
