SELECT *, count(*) AS copies FROM stored_message GROUP BY ALL
