SELECT * FROM lookups WHERE dimension = 'nav_status'
