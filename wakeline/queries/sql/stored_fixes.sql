SELECT vertex_no AS seq, 0::BIGINT AS batch_id, mmsi, m::BIGINT AS m, y AS latitude, x AS longitude,
       sog, cog, nav_status, destination, eta, name, ship_type
FROM sound_vertices
LEFT JOIN named_messages ON vessel_mmsi = mmsi AND epoch(report_time) = m
LEFT JOIN named_vessels USING (mmsi)
QUALIFY row_number() OVER (
    PARTITION BY mmsi, vertex_no
    ORDER BY sog DESC, cog DESC, nav_status_id DESC, destination DESC, eta DESC) = 1
