SELECT seq, t.stored_id AS mobile_type_id, s.stored_id AS nav_status_id
FROM valid
JOIN name_ids t ON t.dimension = 'mobile_type' AND t.name IS NOT DISTINCT FROM mobile_type
JOIN name_ids s ON s.dimension = 'nav_status' AND s.name IS NOT DISTINCT FROM nav_status
