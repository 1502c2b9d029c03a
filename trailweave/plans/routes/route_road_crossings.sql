WITH way AS (SELECT osm_id, unnest($segment_set) AS s FROM $route_mode_overlay WHERE $is_sound),
road AS (
    SELECT DISTINCT osm_id AS road_id, unnest($segment_set) AS t
    FROM roads WHERE highway IN ('motorway', 'trunk', 'primary') AND $is_sound
)
SELECT osm_id, road_id, count(*) AS crossing_count
FROM way JOIN road ON s.a.x <= t.b.x AND t.a.x <= s.b.x
WHERE osm_id != road_id
    AND sign((s.b.x - s.a.x) * (t.a.y - s.a.y) - (s.b.y - s.a.y) * (t.a.x - s.a.x))
        * sign((s.b.x - s.a.x) * (t.b.y - s.a.y) - (s.b.y - s.a.y) * (t.b.x - s.a.x)) < 0
    AND sign((t.b.x - t.a.x) * (s.a.y - t.a.y) - (t.b.y - t.a.y) * (s.a.x - t.a.x))
        * sign((t.b.x - t.a.x) * (s.b.y - t.a.y) - (t.b.y - t.a.y) * (s.b.x - t.a.x)) < 0
GROUP BY ALL
