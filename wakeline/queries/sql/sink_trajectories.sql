SELECT * FROM trajectory_rows
