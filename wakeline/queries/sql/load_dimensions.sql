SELECT * FROM lookups
