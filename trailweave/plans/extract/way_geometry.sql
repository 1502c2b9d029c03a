WITH entries AS (
    SELECT id AS osm_id, unnest(node_ids) AS node_id, generate_subscripts(node_ids, 1) AS position
    FROM osm_ways
)
SELECT osm_id, list({'x': x, 'y': y} ORDER BY position) AS geometry,
    min(x) AS xmin, min(y) AS ymin, max(x) AS xmax, max(y) AS ymax
FROM entries LEFT JOIN $node_projection USING (node_id)
GROUP BY osm_id HAVING count(*) >= 2 AND count(x) = count(*)
