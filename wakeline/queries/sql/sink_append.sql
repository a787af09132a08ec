SELECT * FROM stored_message
