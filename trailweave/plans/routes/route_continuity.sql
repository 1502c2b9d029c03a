WITH vertices AS (
    SELECT DISTINCT relation_id, [relation_id, osm_id] AS way, unnest(geometry) AS point
    FROM $main_members WHERE $is_sound
),
undirected_links AS (
    SELECT DISTINCT a.way AS node, b.way AS neighbour
    FROM vertices AS a JOIN vertices AS b USING (relation_id, point)
),
pieces AS (
    SELECT label[1] AS relation_id, label[2] AS piece_id, count(*) AS way_count
    FROM $least_connected_node GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY relation_id) AS piece_count FROM pieces
