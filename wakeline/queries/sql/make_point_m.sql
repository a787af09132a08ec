SELECT seq, unnest(if(longitude IS NULL, NULL, {x: longitude, y: latitude, m: epoch(parsed_time)}))
FROM valid
