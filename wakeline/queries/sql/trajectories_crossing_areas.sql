WITH segments AS (
    SELECT mmsi, vertex_no, x, y, m, lead(x) OVER line AS to_x, lead(y) OVER line AS to_y
    FROM stored_vertices WHERE abs(x) <= 180 AND abs(y) <= 90
    WINDOW line AS (PARTITION BY mmsi ORDER BY vertex_no) QUALIFY to_x IS NOT NULL
),
met AS (
    SELECT mmsi, vertex_no, m, area_id
    FROM segments JOIN places_in_areas ON longitude = x AND latitude = y
    UNION
    SELECT mmsi, vertex_no, m, area_id
    FROM segments JOIN edges
      ON least(x, to_x) <= greatest(x1, x2) AND greatest(x, to_x) >= least(x1, x2)
     AND least(y, to_y) <= greatest(y1, y2) AND greatest(y, to_y) >= least(y1, y2)
    WHERE sign((to_x - x) * (y1 - y) - (to_y - y) * (x1 - x))
          * sign((to_x - x) * (y2 - y) - (to_y - y) * (x2 - x)) <= 0
      AND sign((x2 - x1) * (y - y1) - (y2 - y1) * (x - x1))
          * sign((x2 - x1) * (to_y - y1) - (y2 - y1) * (to_x - x1)) <= 0
)
SELECT mmsi, area_id, count(*) AS segments, min(m) AS first_m FROM met GROUP BY ALL
