WITH
normalised AS (
    SELECT seq, batch_id, mmsi,
           text_or_null(report_time) AS report_time,
           text_or_null(mobile_type) AS mobile_type,
           number_or_null(latitude) AS latitude,
           number_or_null(longitude) AS longitude,
           text_or_null(nav_status) AS nav_status,
           number_or_null(rot) AS rot,
           number_or_null(sog) AS sog,
           number_or_null(cog) AS cog,
           number_or_null(heading) AS heading,
           text_or_null(imo) AS imo,
           text_or_null(call_sign) AS call_sign,
           text_or_null(name) AS name,
           text_or_null(ship_type) AS ship_type,
           text_or_null(cargo_type) AS cargo_type,
           number_or_null(width) AS width,
           number_or_null(length) AS length,
           text_or_null(position_fixing_device) AS position_fixing_device,
           number_or_null(draught) AS draught,
           text_or_null(destination) AS destination,
           text_or_null(eta) AS eta,
           text_or_null(data_source_type) AS data_source_type,
           number_or_null(to_bow) AS to_bow,
           number_or_null(to_stern) AS to_stern,
           number_or_null(to_port) AS to_port,
           number_or_null(to_starboard) AS to_starboard
    FROM ais_reports
),
reports AS (
    SELECT *, valid_time(report_time) AS parsed_time, valid_time(eta) AS parsed_eta FROM normalised
),
valid AS (
    SELECT * FROM reports
    WHERE latitude <= 90 AND mmsi IS NOT NULL AND parsed_time IS NOT NULL
      AND (eta IS NULL OR parsed_eta IS NOT NULL)
),
clean AS (
    SELECT * EXCLUDE (parsed_time, parsed_eta) REPLACE (parsed_time AS report_time, parsed_eta AS eta)
    FROM (SELECT min(seq) AS seq, * EXCLUDE (seq) FROM valid GROUP BY ALL)
),
clean_as_one_batch AS (
    SELECT * EXCLUDE (parsed_time, parsed_eta) REPLACE (parsed_time AS report_time, parsed_eta AS eta)
    FROM (SELECT min([batch_id, seq]) AS arrival, * EXCLUDE (batch_id, seq) FROM valid GROUP BY ALL)
),
sent_messages AS (
    SELECT seq, batch_id, mmsi, parsed_time AS report_time, mobile_type, nav_status,
           data_source_type, rot, sog, cog, whole(heading) AS heading, draught, cargo_type,
           destination, parsed_eta AS eta
    FROM valid
),
messages AS (SELECT DISTINCT * EXCLUDE (seq) FROM sent_messages),

countries AS (
    SELECT digit AS id, text_or_null(allocated_to) AS country
    FROM country_codes WHERE digit IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY digit ORDER BY row_no) = 1
),
stored_names AS (
    SELECT 'ship_type' AS dimension, id, name FROM stored_ship_type
    UNION ALL SELECT 'mobile_type', id, name FROM stored_mobile_type
    UNION ALL SELECT 'nav_status', id, name FROM stored_nav_status
),
used_names AS (
    SELECT batch_id, mmsi, unnest(['ship_type', 'mobile_type', 'nav_status']) AS dimension,
           unnest([ship_type, mobile_type, nav_status]) AS name
    FROM clean
),
new_names AS (
    SELECT dimension, name, batch_id,
           (SELECT coalesce(max(id), 0) FROM stored_names s WHERE s.dimension = u.dimension)
           + row_number() OVER (PARTITION BY dimension ORDER BY batch_id, name NULLS FIRST) AS id
    FROM (SELECT dimension, name, min(batch_id) AS batch_id FROM used_names GROUP BY ALL) u
    WHERE NOT EXISTS (FROM stored_names s
                      WHERE s.dimension = u.dimension AND s.name IS NOT DISTINCT FROM u.name)
),
lookups AS (
    SELECT dimension, name, id AS stored_id, NULL::BIGINT AS added_in_batch, id FROM stored_names
    UNION ALL SELECT dimension, name, NULL, batch_id, id FROM new_names
),
name_ids AS (
    SELECT dimension, name, max(id) AS id, max(stored_id) AS stored_id FROM lookups GROUP BY ALL
),
first_attributes AS (
    SELECT * REPLACE (nullif(imo, 'Unknown') AS imo, whole(width) AS width, whole(length) AS length,
                      whole(to_bow) AS to_bow, whole(to_stern) AS to_stern,
                      whole(to_port) AS to_port, whole(to_starboard) AS to_starboard)
    FROM (SELECT mmsi, batch_id,
                 arg_min(COLUMNS('^(name|ship_type|imo|call_sign|position_fixing_device|width|length|to_.*)$'), seq)
          FROM clean GROUP BY mmsi, batch_id)
    QUALIFY batch_id = min(batch_id) OVER (PARTITION BY mmsi)
),
new_vessels AS (
    SELECT v.*, t.id AS ship_type_id, c.id AS country_id
    FROM first_attributes v ANTI JOIN stored_vessel USING (mmsi)
    JOIN name_ids t ON t.dimension = 'ship_type' AND t.name IS NOT DISTINCT FROM v.ship_type
    LEFT JOIN countries c ON c.id::VARCHAR = left(v.mmsi::VARCHAR, 3)
),
new_messages AS (
    SELECT g.* RENAME (mmsi AS vessel_mmsi), t.id AS mobile_type_id, s.id AS nav_status_id
    FROM messages g
    JOIN name_ids t ON t.dimension = 'mobile_type' AND t.name IS NOT DISTINCT FROM g.mobile_type
    JOIN name_ids s ON s.dimension = 'nav_status' AND s.name IS NOT DISTINCT FROM g.nav_status
),
named_vessels AS (
    SELECT v.*, t.name AS ship_type, c.country
    FROM stored_vessel v
    LEFT JOIN stored_ship_type t ON t.id = v.ship_type_id
    LEFT JOIN stored_mid c ON c.id = v.country_id
),
named_messages AS (
    SELECT g.*, t.name AS mobile_type, s.name AS nav_status
    FROM stored_message g
    LEFT JOIN stored_mobile_type t ON t.id = g.mobile_type_id
    LEFT JOIN stored_nav_status s ON s.id = g.nav_status_id
),

points AS (
    SELECT mmsi, batch_id, seq, longitude AS x, latitude AS y, epoch(report_time) AS m FROM clean
),
tracks AS (
    SELECT mmsi, coalesce(list({x: x, y: y, m: m} ORDER BY m, batch_id, seq) FILTER (x IS NOT NULL), [])
           AS trajectory
    FROM points GROUP BY mmsi
),
stored_vertices AS (
    SELECT mmsi, generate_subscripts(trajectory, 1) AS vertex_no, unnest(trajectory, recursive := true)
    FROM stored_trajectory
),
sound_vertices AS (
    SELECT * FROM stored_vertices WHERE abs(x) <= 180 AND abs(y) <= 90
    QUALIFY row_number() OVER (PARTITION BY mmsi, m ORDER BY vertex_no) = 1
),
loaded_vertices AS (
    SELECT mmsi, row_number() OVER (PARTITION BY mmsi ORDER BY batch_id NULLS FIRST, place) AS vertex_no,
           x, y, m, batch_id
    FROM (
        FROM (SELECT mmsi, NULL::BIGINT AS batch_id, vertex_no AS place, x, y, m FROM stored_vertices
              UNION ALL
              SELECT mmsi, batch_id, row_number() OVER (PARTITION BY mmsi, batch_id ORDER BY m, seq), x, y, m
              FROM points WHERE x IS NOT NULL)
        WINDOW line AS (PARTITION BY mmsi ORDER BY batch_id NULLS FIRST, place)
        QUALIFY (batch_id IS NOT NULL AND place = 1 AND x = lag(x) OVER line AND y = lag(y) OVER line)
                IS NOT TRUE
    )
),
trajectory_rows AS (
    FROM loaded_vertices
    UNION ALL BY NAME SELECT mmsi, 0 AS vertex_no FROM stored_trajectory
    UNION ALL BY NAME SELECT mmsi, 0 AS vertex_no, min(batch_id) AS batch_id
                      FROM clean ANTI JOIN stored_trajectory USING (mmsi) GROUP BY mmsi
),

positioned AS (
    SELECT * REPLACE (parsed_time AS report_time), epoch(parsed_time)::BIGINT AS m FROM reports
    WHERE mmsi IS NOT NULL AND parsed_time IS NOT NULL AND abs(latitude) <= 90 AND abs(longitude) <= 180
),
fixes AS (
    FROM positioned QUALIFY row_number() OVER (PARTITION BY mmsi, m ORDER BY batch_id, seq) = 1
),
legs AS (
    SELECT *, m - previous_m AS leg_seconds,
           distance_m(previous_latitude, previous_longitude, latitude, longitude) AS leg_m
    FROM (SELECT *, row_number() OVER track AS fix_no, lag(m) OVER track AS previous_m,
                 lag(report_time) OVER track AS previous_time, lag(parsed_eta) OVER track AS previous_eta,
                 lag(latitude) OVER track AS previous_latitude,
                 lag(longitude) OVER track AS previous_longitude
          FROM fixes WINDOW track AS (PARTITION BY mmsi ORDER BY m))
),
tracked AS (
    SELECT *, count(*) FILTER (leg_seconds > 1800) OVER (PARTITION BY mmsi ORDER BY m) AS silences
    FROM legs
),
stops AS (
    SELECT mmsi, min(report_time) AS start_time, max(report_time) AS end_time, count(*) AS fixes,
           avg(latitude) AS latitude, avg(longitude) AS longitude
    FROM (SELECT *, fix_no - row_number() OVER (PARTITION BY mmsi ORDER BY m) AS run
          FROM tracked WHERE sog BETWEEN 0 AND 0.5)
    GROUP BY mmsi, silences, run HAVING max(m) - min(m) >= 900
),

edges AS (
    SELECT area_id, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2
    FROM (SELECT area_id, unnest(ring) AS a, unnest(list_concat(ring[2:], ring[1:1])) AS b
          FROM sea_areas WHERE len(ring) >= 3)
),
places_in_areas AS (
    SELECT x AS longitude, y AS latitude, area_id, kind, name AS area_name
    FROM (SELECT x, y, area_id
          FROM (SELECT longitude AS x, latitude AS y FROM positioned
                UNION SELECT x, y FROM stored_vertices)
          JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
          GROUP BY ALL
          HAVING bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1)
                         AND x BETWEEN least(x1, x2) AND greatest(x1, x2))
              OR count(*) FILTER ((y1 > y) != (y2 > y) AND x < x1 + (x2 - x1) * (y - y1) / (y2 - y1)) % 2 = 1)
    JOIN sea_areas USING (area_id)
),
visits AS (
    SELECT mmsi, area_id, min(report_time) AS start_time, max(report_time) AS end_time, kind,
           count(*) AS fixes
    FROM (SELECT *, fix_no - row_number() OVER (PARTITION BY mmsi, area_id ORDER BY m) AS run
          FROM tracked JOIN places_in_areas USING (longitude, latitude))
    GROUP BY mmsi, area_id, kind, silences, run
),
port_fixes AS (
    SELECT mmsi, m, report_time, latitude, longitude, previous_eta, min(area_id) AS port
    FROM legs JOIN places_in_areas USING (longitude, latitude) WHERE kind = 'port' GROUP BY ALL
),
passages AS (
    SELECT mmsi, a.port AS from_port, port AS to_port, a.report_time AS departure_time,
           m - a.m AS seconds, m - epoch(previous_eta)::BIGINT AS eta_error
    FROM (SELECT *, lag(port_fixes) OVER (PARTITION BY mmsi ORDER BY m) AS a FROM port_fixes)
    WHERE a.port != port
      AND distance_m(a.latitude, a.longitude, latitude, longitude) / (m - a.m) <= 50 * 1852 / 3600
)
