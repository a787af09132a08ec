SELECT * FROM new_names
