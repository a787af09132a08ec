SELECT * FROM lookups WHERE dimension = 'mobile_type'
