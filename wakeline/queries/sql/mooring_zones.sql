WITH RECURSIVE lying AS (
    SELECT DISTINCT floor(longitude * 200)::INTEGER AS cell_x, floor(latitude * 200)::INTEGER AS cell_y, mmsi
    FROM fixes WHERE sog BETWEEN 0 AND 0.5
),
dense AS (SELECT cell_x, cell_y, count(*) AS vessels FROM lying GROUP BY ALL HAVING count(*) >= 2),
reached(cell_x, cell_y, x, y) AS (
    SELECT cell_x, cell_y, cell_x, cell_y FROM dense
    UNION
    SELECT r.cell_x, r.cell_y, d.cell_x, d.cell_y
    FROM reached r JOIN dense d ON d.cell_x BETWEEN x - 1 AND x + 1 AND d.cell_y BETWEEN y - 1 AND y + 1
)
SELECT d.cell_x, d.cell_y, vessels, min([x, y])[1] AS zone_x, min([x, y])[2] AS zone_y,
       count(DISTINCT [x, y]) AS zone_cells, count(DISTINCT mmsi) AS zone_vessels
FROM dense d JOIN reached USING (cell_x, cell_y) JOIN lying l ON l.cell_x = x AND l.cell_y = y
GROUP BY d.cell_x, d.cell_y, vessels
