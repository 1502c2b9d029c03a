WITH bad_nodes AS (SELECT id FROM osm_nodes EXCEPT SELECT node_id FROM $node_projection),
uses AS (SELECT id, unnest(node_ids) AS node FROM osm_ways),
entries AS (SELECT id, unnest(members) AS entry FROM osm_relations),
elements AS (
    SELECT 0 AS kind, id AS target FROM osm_nodes
    UNION ALL SELECT 1, id FROM osm_ways
    UNION ALL SELECT 2, id FROM osm_relations
),
problems AS (
    SELECT 0 AS element_type, id, 'bad_position' AS problem FROM bad_nodes
    UNION ALL SELECT 1, id, 'too_short' FROM osm_ways WHERE coalesce(len(node_ids), 0) < 2
    UNION ALL SELECT 1, uses.id, 'missing_node' FROM uses ANTI JOIN osm_nodes AS n ON n.id = node
    UNION ALL SELECT 1, uses.id, 'bad_node' FROM uses SEMI JOIN bad_nodes AS n ON n.id = node
    UNION ALL SELECT 2, id, 'no_members' FROM osm_relations WHERE coalesce(len(members), 0) = 0
    UNION ALL SELECT 2, id, 'missing_member'
    FROM entries ANTI JOIN elements ON kind = entry.member_type AND target = entry.ref
)
SELECT element_type, id, problem, count(*) AS occurrences FROM problems GROUP BY ALL
