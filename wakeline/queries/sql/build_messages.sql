SELECT * EXCLUDE (mobile_type, nav_status) FROM new_messages
