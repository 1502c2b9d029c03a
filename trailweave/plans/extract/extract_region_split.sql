WITH RECURSIVE
homes AS (
    SELECT node_id,
        greatest(0, least(floor((x + $half_world) / (2 * $half_world / 2048)), 2047))::INT AS tile_x,
        greatest(0, least(floor(($half_world - y) / (2 * $half_world / 2048)), 2047))::INT AS tile_y
    FROM $node_projection
),
links AS (
    SELECT 1 AS owner_type, id AS owner, 0 AS member_type, unnest(node_ids) AS ref FROM osm_ways
    UNION ALL
    SELECT 2, id, entry.member_type, entry.ref
    FROM (SELECT id, unnest(members) AS entry FROM osm_relations)
),
contents(tile_x, tile_y, element_type, id) AS (
    SELECT tile_x, tile_y, 0, node_id FROM homes
    UNION
    SELECT tile_x, tile_y, owner_type, owner
    FROM contents JOIN links ON member_type = element_type AND ref = id
)
SELECT tile_x, tile_y, element_type, id, bool_or(inside) AS inside
FROM (
    SELECT *, true AS inside FROM contents
    UNION ALL
    SELECT tile_x, tile_y, 0, ref, false
    FROM contents JOIN links ON owner_type = element_type AND owner = id
    WHERE element_type = 1 AND ref IN (SELECT id FROM osm_nodes)
)
GROUP BY ALL
