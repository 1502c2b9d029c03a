WITH compared AS (
    SELECT osm_id, count(road.is_sound) AS road_rows,
        bool_or(road.highway IS DISTINCT FROM way.highway) AS other_class,
        bool_and(road.is_sound) AS all_sound,
        bool_or(road.geometry IS DISTINCT FROM way.geometry) AS other_geometry
    FROM (SELECT DISTINCT * FROM highways SEMI JOIN $facility_table_build USING (osm_id)) AS way
    LEFT JOIN (SELECT DISTINCT *, $is_sound AS is_sound FROM roads) AS road USING (osm_id)
    GROUP BY ALL
)
SELECT osm_id, unnest([problem FOR problem IN [
    IF(road_rows = 0, 'no_road', NULL),
    IF(road_rows > 1, 'several_rows', NULL),
    IF(road_rows > 0 AND other_class, 'class_differs', NULL),
    IF(NOT all_sound, 'unsound_geometry', NULL),
    IF(road_rows = 1 AND all_sound AND other_geometry, 'geometry_differs', NULL)
] IF problem IS NOT NULL]) AS problem, road_rows
FROM compared
