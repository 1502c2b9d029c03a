WITH old AS (SELECT * EXCLUDE (line_id) FROM $route_pyramid_build),
new AS (SELECT * EXCLUDE (line_id) FROM $route_pyramid_refresh),
features_to_tile AS (
    SELECT unnest(IF(zoom = 13, [13, 14], [zoom])) AS zoom, geometry, is_removed, 4 AS buffer_pixels
    FROM (
        SELECT *, true AS is_removed FROM (FROM old EXCEPT FROM new)
        UNION ALL
        SELECT *, false FROM (FROM new EXCEPT FROM old)
    )
)
SELECT zoom, tile_x, tile_y, count(*) FILTER (is_removed) AS removed_count,
    count(*) FILTER (NOT is_removed) AS added_count
FROM $tiles_meeting_features GROUP BY ALL
