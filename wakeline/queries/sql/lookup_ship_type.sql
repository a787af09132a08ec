SELECT mmsi, stored_id AS ship_type_id
FROM first_attributes JOIN name_ids t ON dimension = 'ship_type' AND t.name IS NOT DISTINCT FROM ship_type
