UNPIVOT (SELECT
    (SELECT count(*) FROM stored_message ANTI JOIN stored_vessel ON mmsi = vessel_mmsi)
        AS message_without_vessel,
    (SELECT count(mobile_type_id) FROM stored_message ANTI JOIN stored_mobile_type ON id = mobile_type_id)
        AS message_bad_mobile_type,
    (SELECT count(nav_status_id) FROM stored_message ANTI JOIN stored_nav_status ON id = nav_status_id)
        AS message_bad_nav_status,
    (SELECT count(ship_type_id) FROM stored_vessel ANTI JOIN stored_ship_type ON id = ship_type_id)
        AS vessel_bad_ship_type,
    (SELECT count(country_id) FROM stored_vessel ANTI JOIN stored_mid ON id = country_id)
        AS vessel_bad_country,
    (SELECT count(*) FROM stored_vessel ANTI JOIN stored_message ON mmsi = vessel_mmsi)
        AS vessel_without_message,
    (SELECT count(*) FROM stored_vessel ANTI JOIN stored_trajectory USING (mmsi))
        AS vessel_without_trajectory,
    (SELECT count(*) FROM stored_trajectory ANTI JOIN stored_vessel USING (mmsi))
        AS trajectory_without_vessel,
    (SELECT count(*) FROM stored_trajectory WHERE coalesce(len(trajectory), 0) < 2)
        AS trajectory_too_short,
    (SELECT count(*) FROM stored_trajectory
     WHERE [p.m FOR p IN trajectory] != list_sort([p.m FOR p IN trajectory]))
        AS trajectory_out_of_order,
    (SELECT count(*) FROM stored_message) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stored_message))
        AS repeated_message,
    (SELECT count(*) - count(DISTINCT (dimension, name)) FROM stored_names) AS repeated_name
) ON COLUMNS(*) INTO NAME check_name VALUE violations
