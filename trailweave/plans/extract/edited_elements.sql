-- All elements after the diffs, with their tags still as a map.
WITH versions AS (
    SELECT 0 AS element_type, * FROM osm_nodes
    UNION ALL BY NAME SELECT 1 AS element_type, * FROM osm_ways
    UNION ALL BY NAME SELECT 2 AS element_type, * FROM osm_relations
    UNION ALL BY NAME
    FROM osm_diffs WHERE element_type IN (0, 1, 2) AND action IN ('create', 'modify', 'delete')
)
SELECT element_type, id, IF(element_type = 0, lon, NULL) AS lon,
    IF(element_type = 0, lat, NULL) AS lat, IF(element_type = 1, node_ids, NULL) AS node_ids,
    IF(element_type = 2, members, NULL) AS members, tags
FROM versions
QUALIFY row_number() OVER (PARTITION BY element_type, id ORDER BY seq DESC NULLS LAST) = 1
    AND action IS DISTINCT FROM 'delete'
