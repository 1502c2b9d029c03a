WITH paths AS (SELECT *, $bounding_box AS path_box FROM $dedicated_cycleways WHERE $is_sound),
streets AS (
    SELECT osm_id AS road_id, $segment_set AS segments, $bounding_box AS box FROM roads
    WHERE highway NOT IN ('cycleway', 'path', 'footway', 'pedestrian', 'steps', 'bridleway')
        AND $is_sound
),
near AS (
    SELECT DISTINCT osm_id, road_id, unnest(geometry) AS p FROM paths JOIN streets
        ON path_box.xmin <= box.xmax + 26 AND box.xmin - 26 <= path_box.xmax
        AND path_box.ymin <= box.ymax + 26 AND box.ymin - 26 <= path_box.ymax
    WHERE osm_id != road_id
),
per_vertex AS (
    SELECT osm_id, road_id, p, min($distance_to_segment) AS gap
    FROM near JOIN (SELECT road_id, unnest(segments, max_depth := 2) FROM streets) USING (road_id)
    GROUP BY ALL
),
offsets AS (SELECT osm_id, road_id, max(gap) AS stray FROM per_vertex GROUP BY ALL),
tied AS (
    FROM offsets WHERE stray <= 25 QUALIFY stray <= min(stray) OVER (PARTITION BY osm_id) + 1e-6
)
SELECT osm_id, min(road_id) AS road_id, IF(min(stray) < 1e-6, 0, min(stray)) AS road_offset
FROM tied GROUP BY ALL
