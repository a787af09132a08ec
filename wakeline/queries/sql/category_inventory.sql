SELECT *, EXISTS (FROM stored_names s
                  WHERE s.dimension = u.dimension AND s.name IS NOT DISTINCT FROM u.name) AS is_stored
FROM (SELECT dimension, name, count(*) AS reports, count(DISTINCT mmsi) AS vessels,
             min(batch_id) AS first_batch_id
      FROM used_names GROUP BY ALL) u
