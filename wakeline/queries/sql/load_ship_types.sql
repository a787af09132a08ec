SELECT * FROM lookups WHERE dimension = 'ship_type'
