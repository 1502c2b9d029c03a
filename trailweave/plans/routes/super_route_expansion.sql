WITH RECURSIVE
links AS (
    SELECT DISTINCT relation_id AS parent, osm_id AS child FROM route_members WHERE member_type = 2
),
beneath(root_id, relation_id, depth) USING KEY (root_id, relation_id) AS (
    SELECT parent, child, 1 FROM links
    UNION ALL
    SELECT DISTINCT last.root_id, child, last.depth + 1
    FROM beneath AS last
    JOIN links ON parent = last.relation_id
    ANTI JOIN recurring.beneath AS seen ON seen.root_id = last.root_id AND seen.relation_id = child
),
ways AS (FROM route_members WHERE member_type = 1)
SELECT root_id, relation_id, depth, count(DISTINCT osm_id) AS way_count
FROM beneath LEFT JOIN ways USING (relation_id) GROUP BY ALL
