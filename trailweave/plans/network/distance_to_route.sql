WITH RECURSIVE
edges AS (
    SELECT osm_id, [from_x, from_y] AS source, [to_x, to_y] AS target, length
    FROM $cycling_directed_edges
),
points AS (SELECT osm_id, unnest([source, target]) AS node FROM edges),
rides(node, ride_length) USING KEY (node) AS (
    SELECT DISTINCT node, 0::DOUBLE FROM points
    WHERE osm_id IN (SELECT osm_id FROM $main_members WHERE route = 'bicycle')
    UNION ALL
    SELECT source, min(changed.ride_length + length)
    FROM rides AS changed
    JOIN edges ON target = changed.node
    LEFT JOIN recurring.rides AS current ON current.node = source
    WHERE current.node IS NULL OR changed.ride_length + length < current.ride_length
    GROUP BY source
)
SELECT DISTINCT node[1] AS x, node[2] AS y, ride_length FROM points LEFT JOIN rides USING (node)
