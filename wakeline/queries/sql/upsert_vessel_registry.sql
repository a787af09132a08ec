WITH latest AS (
    SELECT mmsi,
           last(name ORDER BY report_time, batch_id, seq) FILTER (is_known(name)) AS name,
           last(imo ORDER BY report_time, batch_id, seq) FILTER (is_known(imo)) AS imo,
           last(call_sign ORDER BY report_time, batch_id, seq) FILTER (is_known(call_sign)) AS call_sign,
           last(ship_type ORDER BY report_time, batch_id, seq) FILTER (is_known(ship_type)) AS ship_type,
           last(width ORDER BY report_time, batch_id, seq) FILTER (width IS NOT NULL) AS width,
           last(length ORDER BY report_time, batch_id, seq) FILTER (length IS NOT NULL) AS length
    FROM clean GROUP BY mmsi
),
merged AS (
    SELECT mmsi, s.mmsi IS NULL AS is_new,
           {name: s.name, imo: s.imo, call_sign: s.call_sign, ship_type: s.ship_type,
            width: s.width, length: s.length} AS held,
           {name: coalesce(l.name, s.name), imo: coalesce(l.imo, s.imo),
            call_sign: coalesce(l.call_sign, s.call_sign), ship_type: coalesce(l.ship_type, s.ship_type),
            width: coalesce(whole(l.width), s.width), length: coalesce(whole(l.length), s.length)} AS now
    FROM named_vessels s FULL JOIN latest l USING (mmsi)
)
SELECT mmsi, unnest(now),
       if(is_new, 'inserted', if(now IS DISTINCT FROM held, 'updated', 'unchanged')) AS outcome
FROM merged
