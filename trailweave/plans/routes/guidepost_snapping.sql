WITH posts AS (
    SELECT DISTINCT relation_id, osm_id AS node_id, geometry[1] AS p
    FROM route_members
    WHERE member_type = 0 AND role = 'guidepost' AND len(geometry) = 1
        AND abs(geometry[1].x) <= $half_world AND abs(geometry[1].y) <= $half_world
),
segments AS (
    SELECT relation_id, osm_id, unnest($segment_set, max_depth := 2)
    FROM $main_members WHERE $is_sound
),
tied AS (
    SELECT relation_id, node_id, osm_id, $distance_to_segment AS gap
    FROM posts LEFT JOIN segments USING (relation_id)
    QUALIFY gap IS NULL OR gap <= min(gap) OVER (PARTITION BY relation_id, node_id) + 1e-6
)
SELECT relation_id, node_id, min(osm_id) AS way_id, min(gap) AS distance FROM tied GROUP BY ALL
