SELECT * EXCLUDE (country) FROM named_vessels
UNION ALL BY NAME SELECT * RENAME (batch_id AS added_in_batch) FROM new_vessels
