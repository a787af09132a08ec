SELECT seq,
       struct_pack(mmsi, name, ship_type, imo, call_sign, position_fixing_device, width, length,
                   to_bow, to_stern, to_port, to_starboard) AS vessel,
       struct_pack(mmsi, report_time, mobile_type, nav_status, data_source_type, rot, sog, cog,
                   heading, draught, cargo_type, destination, eta) AS message,
       struct_pack(mmsi, report_time, latitude, longitude) AS point
FROM (SELECT * REPLACE (parsed_time AS report_time, parsed_eta AS eta) FROM valid)
