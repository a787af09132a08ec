SELECT * FROM trajectory_rows WHERE batch_id IS NOT NULL
