WITH lines_to_simplify AS (
    SELECT DISTINCT osm_id AS id, geometry, $pixel_size AS tolerance,
        len(geometry)::INT AS vertices_before
    FROM highways, (SELECT 14 AS zoom) WHERE $is_sound AND $planar_length > 20
)
SELECT id AS osm_id, geometry, vertices_before FROM $douglas_peucker
