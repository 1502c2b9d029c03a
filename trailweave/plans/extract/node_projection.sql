SELECT id AS node_id, 6378137 * radians(lon) AS x,
    6378137 * ln(tan(pi() / 4 + radians(lat) / 2)) AS y
FROM osm_nodes
WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -85.0511 AND 85.0511
