WITH asked AS (SELECT *, 4 * $pixel_size AS buffer FROM $valid_requests WHERE layer = 'route'),
stored AS (
    SELECT zoom AS stored_zoom, line_id, len(geometry) AS vertices, $bounding_box AS box
    FROM $route_pyramid_build
)
SELECT request_id, zoom, count(line_id) AS feature_count,
    coalesce(sum(vertices), 0)::BIGINT AS vertex_count,
    min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM asked LEFT JOIN stored ON stored_zoom = least(zoom, 13)
    AND box.xmin <= bbox.xmax + buffer AND box.xmax >= bbox.xmin - buffer
    AND box.ymin <= bbox.ymax + buffer AND box.ymax >= bbox.ymin - buffer
GROUP BY ALL
