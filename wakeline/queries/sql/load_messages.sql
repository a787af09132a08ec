SELECT * FROM named_messages UNION ALL BY NAME SELECT * FROM new_messages
