WITH entries AS (
    SELECT id AS relation_id, unnest(members) AS entry, tags, tags['network'] AS network
    FROM osm_relations
    WHERE tags['type'] = 'route' AND tags['route'] IN ('bicycle', 'hiking')
),
shapes AS (
    SELECT 1 AS kind, osm_id AS id, geometry FROM $way_geometry
    UNION ALL
    SELECT 0, node_id, [{'x': x, 'y': y}] FROM $node_projection
)
SELECT relation_id, entry.ref AS osm_id, coalesce(entry.role, '') AS role,
    entry.member_type AS member_type, tags['route'] AS route, geometry,
    coalesce(tags['ref'], '') AS ref, network, coalesce(tags['name'], '') AS name
FROM entries LEFT JOIN shapes ON kind = entry.member_type AND id = entry.ref
WHERE entry.ref IS NOT NULL AND entry.member_type IN (0, 1, 2) AND $network_level IS NOT NULL
